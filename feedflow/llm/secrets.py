"""Secret scanning with built-in functions only.

Known forms (assignments to secret-like names, access keys, long hex strings)
are found by pattern. Other random-looking strings are found by entropy: a
window slides over each candidate, character counts are updated for the one
that enters and the one that leaves, and the highest entropy is held against a
limit for the candidate's alphabet. Harmless forms are suppressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.texts import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
WINDOW = 20
# Unbroken strings of at least a window with a digit and a letter, or with letters of both cases, in them.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
             r"|(?=[a-z+/_-]*+[A-Z])(?=[A-Z+/_-]*+[a-z]))[A-Za-z0-9+/_-]{20,}+={0,2}")
# Bits per character that a window of random characters of the alphabet exceeds
# nearly always, and one of words or numbers hardly ever.
HEX_BITS, MIXED_BITS = 2.9, 3.8
# Without digits, long names come near random strings; WORD and ODD_WORD tell most of them apart.
LETTER_BITS = 3.5
ALLOWED = (r"(?i)example|sample|dummy|placeholder|x{6}|(.)\1{7}|0123456789|abcdefgh"
           r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
# The groups give nothing back, since retrying a path of thousands of parts exhausts the stack.
NUMBERED_NAME = r"(?i)^(?:[a-z]++[/_-])++[a-z]*+[0-9]{0,8}$"
# Words of a compound name, and those that are rare in one: capitals in a row and words of one or two letters.
WORD = r"[A-Z]+[a-z]*|[a-z]+"
ODD_WORD = r"[A-Z]{2,}[a-z]*|(?<![A-Za-z])[a-z](?![a-z])|[A-Z][a-z]?(?![a-z])"
KINDS = ("assign", "access", "hex", "entropy")


def located(text: Column, pattern: str) -> Column:
    """``(start, end, found)`` of a pattern's leftmost, non-overlapping matches, in code points.

    The lengths of the matches and of the pieces between them add up to the positions.
    """
    def step(at: Column, x: Column) -> Column:
        start = at["at"] + F.length(x["gap"])
        end = start + F.length(x["found"])
        return F.struct(end.alias("at"), F.concat(at["spans"], F.array(
            F.struct(start.alias("start"), end.alias("end"), x["found"].alias("found")))).alias("spans"))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), found, lambda g, f: F.struct(g.alias("gap"), f.alias("found")))
    none = F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    spans = F.aggregate(F.filter(pairs, lambda p: p["found"].isNotNull()), start, step, lambda at: at["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any window of an ASCII string."""
    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n)).otherwise(0.0)

    def step(state: Column, x: Column) -> Column:
        came, left = x["came"], x["left"]
        n_came, n_left = F.get(state["counts"], came), F.get(state["counts"], F.coalesce(left, F.lit(0)))
        gain = weight(n_came + 1) - weight(n_came)
        loss = F.when(left.isNull(), 0.0).otherwise(weight(n_left - 1) - weight(n_left))
        total = state["total"] + F.when(came.eqNullSafe(left), 0.0).otherwise(gain + loss)
        counts = F.transform(state["counts"], lambda n, c: n + (c == came).cast("int") - c.eqNullSafe(left).cast("int"))
        full = F.when(x["i"] >= window - 1, F.log2(F.lit(window)) - total / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["peak"], full).alias("peak"))

    codes = F.transform(F.filter(F.split(string, ""), lambda c: c != ""), F.ascii)
    delayed = F.concat(F.array_repeat(F.lit(None).cast("int"), window), codes)
    moves = F.transform(F.arrays_zip(codes.alias("came"), delayed.alias("left")),
                        lambda x, i: F.struct(x["came"].alias("came"), x["left"].alias("left"), i.alias("i")))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"))
    return F.aggregate(F.filter(moves, lambda x: x["came"].isNotNull()), start, step, lambda s: s["peak"])


def is_compound_name(string: Column) -> Column:
    """Whether a string of letters reads as joined words: at most a third of them are odd."""
    return 3 * F.regexp_count(string, F.lit(ODD_WORD)) <= F.regexp_count(string, F.lit(WORD))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Adds ``secrets``, an array of ``(start, rank, end, kind)`` by start and then kind.

    Positions count code points; ends are exclusive. Spans of different kinds may
    overlap. A null or empty text has no secrets. An existing column of that name
    is replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def of_kind(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"),
            F.lit(kind).alias("kind")))

    def random(s: Column) -> Column:
        letters = ~s["found"].rlike("[0-9]")
        limit = (F.when(s["found"].rlike("^[0-9a-fA-F]+$"), HEX_BITS).when(letters, LETTER_BITS)
                 .otherwise(MIXED_BITS))
        name = F.when(letters, is_compound_name(s["found"])).otherwise(s["found"].rlike(NUMBERED_NAME))
        return F.when(s["found"].rlike(ALLOWED) | name, False).otherwise(peak_entropy(s["found"]) >= limit)

    assigned = F.filter(located(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6)
    return docs.withColumn("secrets", F.sort_array(F.concat(
        of_kind("assign", assigned), of_kind("access", located(text, ACCESS)), of_kind("hex", located(text, HEX)),
        of_kind("entropy", F.filter(located(text, CANDIDATE), random)))))


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every secret span, overlapping ones as one, replaced by ``mark``."""
    def step(done: Column, s: Column) -> Column:
        gap = F.substr(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["text"].alias("text"))
                      ).otherwise(F.struct(s["end"].alias("at"), F.concat(done["text"], gap, F.lit(mark)).alias("text")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(secrets, start, step, lambda d: F.concat(d["text"], F.substr(text, d["at"] + 1)))
    return F.when(F.size(secrets) > 0, clean).otherwise(text)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts of the known forms and the spans of all."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", counted("assign"), counted("access"), counted("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
