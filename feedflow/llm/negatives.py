"""Mining of hard negatives: rows of other labels that come near an anchor, but not too near.

Rows are ordered along a Hilbert curve within their label and written as Parquet blocks,
each with the least and greatest value of every dimension. From these zone maps,
interval arithmetic gives the range of inner products that a block can have with an
anchor, which tells the files and then the blocks that can hold a result. Anchors are
taken in slabs of bounded size, which visit the blocks where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedflow.llm.texts import read_table
from feedflow.llm.vectors import common_width, on_grid
from feedflow.session import run_dir
from feedflow.sources.tables import read_landed

# Steps per unit in which components are counted; entries beyond LARGEST steps count as that many.
GRID, LARGEST = 256, 1 << 18
POSITIVES, NEGATIVES = 5, 10
# A negative's score, in hundredths of the positive's.
LEAST, MOST = 30, 90
BLOCK_ROWS = 4096
SLAB_ANCHORS = 32_768
# Anchors multiplied with a block at once.
TILE = 1024
# Dimensions and bits of the curve.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
NONE = np.iinfo(np.int64).min
BLOCKS = "label long, ids binary, points binary, low binary, high binary"


def hilbert_places(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of whole coordinates below ``1 << bits``."""
    x = cells.T.astype(np.int64)
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for i in range(len(x)):
            turned = (x[i] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(1, bits):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for row in x:
            place = place << 1 | row >> bit & 1
    return place


def placed_points(rows: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id``, ``label``, ``place`` on the curve and ``point`` of all usable rows, and the vectors' length.

    The curve runs through the dimensions that spread most, cut evenly over six standard deviations.
    """
    width = common_width(rows) or 1

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, width))
        for batch in batches:
            points = on_grid(batch["embedding"], width, GRID, LARGEST)[1].astype(float)
            total += [np.full(width, len(points)), points.sum(0), (points * points).sum(0)]
        yield pa.record_batch([pa.array(np.arange(width), pa.int32()), *map(pa.array, total)], names=["i", "n", "s", "q"])

    sums = rows.select("embedding").mapInArrow(measure, "i int, n double, s double, q double").groupBy("i").agg(
        F.sum("n"), F.sum("s"), F.sum("q")).orderBy("i").collect()
    n, s, q = np.array([r[1:] for r in sums] or [[0, 0, 0]], float).T
    mean = s / np.maximum(n, 1)
    spread = np.sqrt(np.maximum(q / np.maximum(n, 1) - mean * mean, 1e-9))
    widest = np.argsort(-spread, kind="stable")[:CURVE_DIMENSIONS]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, points = on_grid(batch["embedding"], width, GRID, LARGEST)
            cells = ((points[:, widest] - mean[widest]) / spread[widest] / 6 + 0.5) * (1 << CURVE_BITS)
            places = hilbert_places(np.clip(cells, 0, (1 << CURVE_BITS) - 1).astype(np.int64))
            left = batch.filter(pa.array(usable))
            yield pa.record_batch([left["vec_id"], left["label"], pa.array(places),
                                   pa.array([p.tobytes() for p in points.astype(np.int32)], pa.binary())],
                                  names=["vec_id", "label", "place", "point"])

    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where(
        "vec_id is not null and label is not null").mapInArrow(place, "vec_id long, label long, place long, point binary"), width


def write_blocks(points: DataFrame, width: int, path: str) -> None:
    """Writes the points in curve order as blocks of one label each, rows by id, with their zone maps."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, ids = batch["label"].to_numpy(), batch["vec_id"].to_numpy()
            all_points = np.frombuffer(b"".join(batch["point"].to_pylist()), np.int32).reshape(-1, width)
            cuts = np.flatnonzero(np.diff(labels)) + 1
            made = []
            for run in np.split(np.arange(len(labels)), cuts):
                for at in range(0, len(run), BLOCK_ROWS):
                    rows = run[at:at + BLOCK_ROWS]
                    rows = rows[np.argsort(ids[rows], kind="stable")]
                    p = all_points[rows]
                    made.append((int(labels[rows[0]]), ids[rows].tobytes(), p.tobytes(), p.min(0).tobytes(), p.max(0).tobytes()))
            if made:
                yield pa.record_batch([pa.array(c) for c in zip(*made)], names=["label", "ids", "points", "low", "high"])

    # The id splits a place that very many equal vectors share.
    order = ["label", "place", "vec_id"]
    points.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, BLOCKS).write.parquet(path)


@dataclass
class Slab:
    """Some anchors, and per anchor the least and most that a result may score, for each of its ``windows``."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    wanted: int

    def may_hold(self, label: int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The anchors whose windows overlap the scores that a block can reach, with the range of these."""
        ours = np.flatnonzero((self.labels == label) == self.same_label)
        above, below = np.maximum(self.points[ours], 0), np.minimum(self.points[ours], 0)
        least, most = above @ low + below @ high, above @ high + below @ low
        meets = ((least[:, None] <= self.most[ours]) & (most[:, None] >= self.least[ours])).any(1)
        return ours[meets], least[meets], most[meets]


class Best:
    """The best results so far of every window of a slab: highest score first, then lowest id."""

    def __init__(self, slab: Slab):
        self.slab = slab
        self.scores = np.full((*slab.least.shape, slab.wanted), NONE)
        self.ids = np.full(self.scores.shape, np.iinfo(np.int64).max)

    def visit(self, block: dict, width: int) -> None:
        slab, k = self.slab, self.slab.wanted
        low, high = (np.frombuffer(block[c], np.int32).astype(float) for c in ("low", "high"))
        near, _, most = slab.may_hold(block["label"], low, high)
        near = near[(most[:, None] >= self.scores[near, :, -1]).any(1)]
        if not len(near):
            return
        ids = np.frombuffer(block["ids"], np.int64)
        points = np.frombuffer(block["points"], np.int32).reshape(-1, width).astype(float).T
        n, backwards = len(ids), np.arange(len(ids))[::-1]
        for at in range(0, len(near), TILE):
            anchors = near[at:at + TILE]
            scores = (slab.points[anchors] @ points).astype(np.int64)
            own = ids[None] == slab.ids[anchors, None]
            for w in range(slab.least.shape[1]):
                bar = np.maximum(self.scores[anchors, w, -1], slab.least[anchors, w])
                fits = (scores >= bar[:, None]) & (scores <= slab.most[anchors, w, None]) & ~own
                some = np.flatnonzero(fits.any(1))
                # A row's place in the block, which is in order of ids, breaks ties.
                ranked = np.where(fits[some], scores[some] * n + backwards, NONE)
                if n > k:
                    ranked = np.partition(ranked, n - k, axis=1)[:, n - k:]
                real = ranked != NONE
                found = np.where(real, ranked // n, NONE), np.where(real, ids[n - 1 - ranked % n], np.iinfo(np.int64).max)
                rows = anchors[some]
                all_scores = np.concatenate([self.scores[rows, w], found[0]], axis=1)
                all_ids = np.concatenate([self.ids[rows, w], found[1]], axis=1)
                # NONE has no positive counterpart, but ~NONE is the largest number.
                order = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
                self.scores[rows, w] = np.take_along_axis(all_scores, order, 1)
                self.ids[rows, w] = np.take_along_axis(all_ids, order, 1)

    def rows(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores != NONE)
        return pa.record_batch([pa.array(self.slab.ids[anchor]), pa.array(window.astype(np.int32)),
                                pa.array(self.ids[anchor, window, place]), pa.array(self.scores[anchor, window, place])],
                               names=["anchor_id", "window", "vec_id", "score"])


def search(spark: SparkSession, path: str, slab: Slab) -> DataFrame:
    """Each window's best rows, as ``anchor_id, window, vec_id, score, rank``, from the blocks in ``path``.

    Only files with a block that can hold a result are read beyond their zone maps. Every
    task sends at most ``slab.wanted`` rows a window.
    """
    width, shared = slab.points.shape[1], spark.sparkContext.broadcast(slab)

    def useful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = set()
        for batch in batches:
            for b in batch.to_pylist():
                if b["file"] not in files and len(shared.value.may_hold(
                        b["label"], *(np.frombuffer(b[c], np.int32).astype(float) for c in ("low", "high")))[0]):
                    files.add(b["file"])
        yield pa.record_batch([pa.array(sorted(files), pa.string())], names=["file"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                best.visit(batch.slice(i, 1).to_pylist()[0], width)
        yield best.rows()

    zones = spark.read.schema(BLOCKS).parquet(path).select("label", "low", "high", F.col("_metadata.file_path").alias("file"))
    files = [r["file"] for r in zones.mapInArrow(useful, "file string").distinct().collect()]
    found = "anchor_id long, window int, vec_id long, score long"
    if not files:
        return spark.createDataFrame([], f"{found}, rank int")
    rank = F.row_number().over(W.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id"))
    best = spark.read.schema(BLOCKS).parquet(*files).mapInArrow(visit, found)
    return best.withColumn("rank", rank).where(F.col("rank") <= slab.wanted)


def hard_negatives(rows: DataFrame, is_anchor: str) -> DataFrame:
    """Up to ten hard negatives for each of an anchor's up to five nearest rows of its label.

    ``rows`` have ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is an SQL condition on
    ``vec_id`` and ``label``. A score is the inner product of components counted in steps of
    1/256. A positive's negatives are the highest-scoring rows of other labels that score 30 to
    90 hundredths of what it does. Equal scores go by lower id. Rows with a null id or label, or
    a vector that is null, holds a null or non-finite entry or has another length than most, take
    no part. A row repeated is a result each time, but an anchor once, and never its own positive.
    """
    spark = rows.sparkSession
    path = run_dir(spark, "negatives")
    points, width = placed_points(rows)
    write_blocks(points, width, f"{path}/blocks")
    anchors = points.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "place", "point")).alias("row"))
    anchors.select("vec_id", "row.*").write.parquet(f"{path}/anchors")
    anchors = spark.read.parquet(f"{path}/anchors")
    slabs = anchors.count() // SLAB_ANCHORS + 1
    # Neighbours on the curve need the same blocks.
    (anchors.repartitionByRange(slabs, "label", "place", "vec_id").withColumn("slab", F.spark_partition_id())
     .write.partitionBy("slab").parquet(f"{path}/slabs"))
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for number in range(slabs):
        part = spark.read.schema("vec_id long, label long, point binary, slab int").parquet(f"{path}/slabs").where(
            F.col("slab") == number).select("vec_id", "label", "point").toArrow()
        if not part.num_rows:
            continue
        ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
        own = np.frombuffer(b"".join(part["point"].to_pylist()), np.int32).reshape(-1, width).astype(float)
        free = np.full((len(ids), 1), NONE + 1), np.full((len(ids), 1), ~NONE)
        positives = search(spark, f"{path}/blocks", Slab(ids, labels, own, *free, True, POSITIVES)).toArrow()

        # Windows of missing positives, and of negative scores, are empty.
        place, rank = np.argsort(ids), positives["rank"].to_numpy() - 1
        anchor = place[np.searchsorted(ids, positives["anchor_id"].to_numpy(), sorter=place)]
        scores = positives["score"].to_numpy()
        least, most = (np.full((len(ids), POSITIVES), empty) for empty in (~NONE, NONE))
        least[anchor, rank], most[anchor, rank] = -(-LEAST * scores // 100), MOST * scores // 100
        negatives = search(spark, f"{path}/blocks", Slab(ids, labels, own, least, most, False, NEGATIVES))
        chosen = spark.createDataFrame(positives).select(
            "anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        negatives.join(chosen, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{path}/found/slab={number}")
    found = read_landed(spark.read.schema(result).parquet, f"{path}/found")
    return spark.createDataFrame([], result) if found is None else found.drop("slab")


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh carries the label after its own."""
    rows = read_table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select("vec_id", label.alias("label"), "embedding"), "vec_id % 100 = 0")
