"""Resharding with the fewest moved bytes.

Documents sit in old shards; the new shards are to hold row counts at most one
apart. Rows of an old shard are grouped into blocks by size. A minimum-cost flow
sends each block's rows either home, free of charge, or through a hub to shards
with room, at the block's bytes per row. Its solution fixes every row's place by
arithmetic on the row's rank in its block.
"""

from __future__ import annotations

from heapq import heappop, heappush
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedflow.llm.texts import read_table
from feedflow.session import run_dir, shared_dir

SHARDS = 24
OVERHEAD_BYTES = 8
# Text of the rows that are ranked together in one task.
PART_BYTES = 32 << 20


def min_cost_flow(edges: list[tuple], source, sink) -> dict[tuple, int]:
    """The cheapest of the largest flows from ``source`` to ``sink``.

    ``edges`` are ``(from, to, capacity, cost)`` with costs of zero or more.
    Sends flow along cheapest paths, one after another, keeping costs reduced
    by node potentials so that undoing earlier flow never has a negative cost.
    """
    room, price, near = {}, {}, {}
    for a, b, capacity, cost in edges:
        room[a, b], room[b, a] = capacity, 0
        price[a, b], price[b, a] = cost, -cost
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    height = dict.fromkeys(near, 0)
    while True:
        order = count()
        best, back, heap, done = {source: 0}, {}, [(0, next(order), source)], set()
        while heap:
            d, _, a = heappop(heap)
            if a in done:
                continue
            done.add(a)
            for b in near.get(a, ()):
                if room[a, b] and b not in done:
                    far = d + price[a, b] + height[a] - height[b]
                    if b not in best or far < best[b]:
                        best[b], back[b] = far, a
                        heappush(heap, (far, next(order), b))
        if sink not in best:
            return {(a, b): room[b, a] for a, b, _, _ in edges if room[b, a]}
        most = max(best.values())
        for a in height:
            height[a] += best.get(a, most)
        path, b = [], sink
        while b != source:
            path.append((back[b], b))
            b = back[b]
        sent = min(room[e] for e in path)
        for a, b in path:
            room[a, b] -= sent
            room[b, a] += sent


def plan_moves(blocks: list[tuple], shards: int) -> tuple[list[dict], list[tuple[int, int, int]]]:
    """Where each block's rows go.

    ``blocks`` are ``(old shard or None, size class, rows, bytes)``. Returns per
    block how many rows stay, the first slot of those, and the block's start in
    the line of moved rows; and per shard with room the end of its part of that
    line, the shard, and what to add to a place in line to get a slot.
    """
    total = sum(b[2] for b in blocks)
    edges = [(f"to {s}", "end", total // shards, 0) for s in range(shards)]
    # Any shard may take one of the rows that are left over.
    edges += [(f"to {s}", "spare", 1, 0) for s in range(shards)] + [("spare", "end", total % shards, 0)]
    edges += [("hub", f"to {s}", total, 0) for s in range(shards)]
    for i, (old, _, rows, size) in enumerate(blocks):
        edges += [("start", i, rows, 0), (i, "hub", rows, -(-size // rows))]
        if old is not None and 0 <= old < shards:
            edges.append((i, f"to {old}", rows, 0))
    flow = min_cost_flow(edges, "start", "end")
    held, line, plans = [0] * shards, 0, []
    for i, (old, size_class, rows, _) in enumerate(blocks):
        stay = flow.get((i, f"to {old}"), 0)
        plans.append({"old_shard": old, "size_class": size_class, "stay": stay,
                      "slot_from": held[old] if stay else 0, "line_from": line})
        line += rows - stay
        if stay:
            held[old] += stay
    ends, at = [], 0
    for s in range(shards):
        if moved := flow.get(("hub", f"to {s}"), 0):
            ends.append((at + moved, s, held[s] - at))
            at += moved
    return plans, ends


def text_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + OVERHEAD_BYTES


def text_crc32() -> Column:
    return F.crc32(F.coalesce("text", F.lit("")))


class Resharding:
    """A plan that evens out shards, and the place of each row in it.

    Shards' row counts differ by one at most and slots run from 0 without gaps.
    Rows whose old shard is null or no longer exists all move. A null text has no
    bytes. Rows that repeat in all columns each have a place of their own. Only
    counts per old shard and size class, an eighth of an octave, reach the driver.
    """

    BLOCK = ("home", "size_class")

    def __init__(self, docs: DataFrame, old_shard: Column, shards: int = SHARDS):
        shared_dir(docs.sparkSession)  # checkpoints go there
        old_shard = old_shard.cast("int")
        self.docs, self.old_shard = docs, old_shard
        self.home = F.when(old_shard.between(0, shards - 1), old_shard).otherwise(-1)
        sizes = self._rows().select(*self.BLOCK, "size", "spread").checkpoint()
        blocks = sorted(map(tuple, sizes.groupBy(*self.BLOCK).agg(F.count("*"), F.sum("size")).collect()))
        plans, self.ends = plan_moves(blocks, shards)
        self.changed = sorted({s for _, s, _ in self.ends} | {
            b[0] for b, p in zip(blocks, plans, strict=True) if b[0] >= 0 and p["stay"] < b[2]})
        plan = docs.sparkSession.createDataFrame(
            [(b[0], b[1], b[3] // PART_BYTES + 1, p["stay"], p["slot_from"], p["line_from"])
             for b, p in zip(blocks, plans, strict=True)],
            "home int, size_class int, parts long, stay long, slot_from long, line_from long")
        self.plan = plan
        before = W.partitionBy(*self.BLOCK).orderBy("part").rowsBetween(W.unboundedPreceding, -1)
        self.offsets = (self._parts(sizes).groupBy(*self.BLOCK, "part").count()
                        .withColumn("rank_from", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
                        .join(F.broadcast(plan.drop("parts")), [*self.BLOCK]))

    def _rows(self, *more: Column) -> DataFrame:
        rows = self.docs.select("doc_id", text_size().alias("size"), text_crc32().alias("text_crc32"),
                                self.old_shard.alias("old_shard"), self.home.alias("home"), *more)
        return rows.withColumns({"size_class": F.floor(8 * F.log2("size")).cast("int"),
                                 "spread": F.xxhash64("doc_id", "text_crc32")})

    def _parts(self, rows: DataFrame) -> DataFrame:
        """Cuts blocks into parts that one task can sort."""
        return (rows.join(F.broadcast(self.plan.select(*self.BLOCK, "parts")), [*self.BLOCK])
                .withColumn("part", F.pmod("spread", "parts")).drop("parts", "spread"))

    def _place(self, rows: DataFrame) -> DataFrame:
        """Adds ``shard`` and ``slot`` by each row's rank in its block; rows are shuffled once, whatever they carry."""
        order = W.partitionBy(*self.BLOCK, "part").orderBy("doc_id", "text_crc32", "size")
        rank = F.col("rank_from") + F.row_number().over(order) - 1
        place = F.col("line_from") + F.col("rank") - F.col("stay")
        ends = [F.struct(F.lit(e).alias("end"), F.lit(s).alias("shard"), F.lit(a).alias("add")) for e, s, a in self.ends or [(0, 0, 0)]]
        target = F.element_at(F.filter(F.array(*ends), lambda x: x["end"] > F.col("place")), 1)
        stays = F.col("rank") < F.col("stay")
        return (self._parts(rows).join(self.offsets, [*self.BLOCK, "part"])
                .withColumn("rank", rank).withColumn("place", place).withColumn("target", F.when(~stays, target))
                .withColumns({"shard": F.when(stays, F.col("home")).otherwise(F.col("target.shard")).cast("int"),
                              "slot": F.when(stays, F.col("slot_from") + F.col("rank"))
                              .otherwise(F.col("place") + F.col("target.add")).cast("long")}))

    def places(self, changed: bool = True) -> DataFrame:
        """``doc_id``, ``size``, ``text_crc32``, ``old_shard``, ``shard`` and ``slot`` of every row, or of those in
        shards that stay as they are."""
        rows = self._rows() if changed else self._rows().where(~F.col("home").isin(-1, *self.changed))
        return self._place(rows).select("doc_id", "size", "text_crc32", "old_shard", "shard", "slot")

    def write_changed(self, path: str) -> None:
        """Writes the shards that gain or lose rows to ``path/shard=N``, each row with its ``slot``.

        Shards whose rows all stay are left as they are; a shard that loses all its rows has no folder.
        """
        columns = self.docs.drop("shard", "slot").columns
        rows = self._rows(F.struct(*columns).alias("row")).where(F.col("home").isin(-1, *self.changed))
        self._place(rows).select("row.*", "slot", "shard").write.partitionBy("shard").parquet(path)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Moves documents from one shard per source to even shards and lists every document's place.

    The changed shards are written to the shared folder, and their rows are listed as read from there.
    """
    docs = read_table(spark, root, "documents")
    old_shard = F.pmod(F.xxhash64("source"), F.lit(SHARDS)).cast("int")
    moves = Resharding(docs, old_shard)
    path = f"{run_dir(spark, 'shards')}/changed"
    moves.write_changed(path)
    columns = docs.drop("shard", "slot").schema.add("slot", "long").add("shard", "integer")
    written = spark.read.schema(columns).parquet(path).select(
        "doc_id", text_size().alias("size"), text_crc32().alias("text_crc32"), old_shard.alias("old_shard"), "shard", "slot")
    return written.union(moves.places(changed=False)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")
