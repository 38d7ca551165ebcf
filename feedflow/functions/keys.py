"""Message keys and request URLs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def message_key(value: Column) -> Column:
    """A name or an id as UTF-8 key bytes (ids in decimal, no sign or padding)."""
    return value.cast("string").cast("binary")


def key_text(key: Column) -> Column:
    """Key bytes back to text; invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(key.cast("string"))


def key_to_id(key: Column) -> Column:
    """Key bytes read back as a bigint id; null when null or not all ASCII digits."""
    t = key.cast("string")
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))


# Constants of MurmurHash2, with the seed that topic producers use.
MURMUR_FACTOR, MURMUR_SEED = np.uint32(0x5BD1E995), np.uint32(0x9747B28C)


def murmur2_of(keys: pa.Array) -> pa.Array:
    """``murmur2`` of an array of bytes: each step takes the next four bytes of all keys that have them."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(keys), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    size = np.diff(ends, prepend=0)
    data = np.frombuffer(b"".join(k for k in keys.to_pylist() if k), np.uint8).astype(np.uint32)
    start, h = ends - size, MURMUR_SEED ^ size.astype(np.uint32)
    rows, at = np.flatnonzero(size >= 4), 0
    while len(rows):
        first = start[rows] + at
        k = (data[first] | data[first + 1] << 8 | data[first + 2] << 16 | data[first + 3] << 24) * MURMUR_FACTOR
        h[rows] = h[rows] * MURMUR_FACTOR ^ (k ^ k >> 24) * MURMUR_FACTOR
        at += 4
        rows = rows[size[rows] >= at + 4]
    for i in range(3):
        rows = np.flatnonzero(size % 4 > i)
        h[rows] ^= data[ends[rows] - size[rows] % 4 + i] << 8 * i
    h = np.where(size % 4 > 0, h * MURMUR_FACTOR, h)
    h = (h ^ h >> 13) * MURMUR_FACTOR
    return pa.array((h ^ h >> 15) & 0x7FFFFFFF, pa.int64(), mask=keys.is_null().to_numpy(zero_copy_only=False))


def murmur2(key: Column) -> Column:
    """The 32-bit MurmurHash2 of bytes, sign bit cleared, by which topic producers place keys; null for null."""
    return F.arrow_udf(murmur2_of, "bigint")(key)


def fill_template(template: str, **values: Column) -> Column:
    """Fill ``{name}`` placeholders of a URL template with column values.

    Secrets (API keys) are never passed here; the fetcher adds them to the
    outgoing request, so they never enter a column, a plan or an error text.
    """
    parts: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        end = rest.find("}", start)
        if start < 0 or end < 0:
            parts.append(F.lit(rest))
            break
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(values[rest[start + 1 : end]].cast("string"))
        rest = rest[end + 1 :]
    return F.concat(*parts) if parts else F.lit("")


def form_encode(text: Column) -> Column:
    """application/x-www-form-urlencoded text: letters, digits and .-*_ kept, space as +."""
    return F.url_encode(text)
