"""Turns raw documents into training tokens, stage by stage.

Every stage is ``(name, function)``; a function takes the session, the documents
that the stage before it kept, and the folder of tables. What it returns is
written as Parquet and read again as the next stage's documents, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.decontamination import mark_contamination
from feedflow.llm.pieces import default_model, encode_pieces
from feedflow.llm.secrets import find_secrets, redacted
from feedflow.llm.simhash import near_duplicate_groups
from feedflow.llm.texts import read_table
from feedflow.llm.toxicity import fit_toxicity, score_toxicity
from feedflow.session import run_dir


def put_aside(docs: DataFrame, *made: str) -> tuple[DataFrame, list[Column]]:
    """The documents with columns that an operator would replace renamed, and what gives all columns back."""
    aside = {c: f"{c} of the input" for c in made if c in docs.columns}
    return docs.withColumnsRenamed(aside), [F.col(aside.get(c, c)).alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that a network trained on labelled ones scores 0.5 or more."""
    network = fit_toxicity(docs, read_table(spark, root, "labels"))
    docs, columns = put_aside(docs, "score")
    return score_toxicity(docs, network, keep_text=True).where("score < 0.5").select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    groups = near_duplicate_groups(docs)
    first = F.min(F.struct("doc_id", "text_hash"))
    kept = groups.groupBy("component").agg(first.alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    docs, columns = put_aside(docs, *kept.columns)
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_hash"))
    return docs.join(kept, same).dropDuplicates(["kept_id", "kept_hash"]).select(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    docs, columns = put_aside(docs, "n_words", "n_hit", "item_ids", "spans")
    marked = mark_contamination(docs, read_table(spark, root, "benchmark"), keep_text=True)
    return marked.where("n_hit = 0").select(*columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces secrets by a mark; no document goes."""
    docs, columns = put_aside(docs, "secrets")
    found = find_secrets(docs).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of each document that is left, and a digest of the text that they spell."""
    return encode_pieces(docs, default_model(), decode=True).select(
        "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages over the ``documents`` table; each stage's result stays in the shared folder."""
    docs, out = read_table(spark, root, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
