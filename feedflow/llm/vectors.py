"""Reading columns of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_width(rows: DataFrame, vector: str = "embedding") -> int:
    """The length that most vectors of a table have, the longer one of two; 0 without any."""
    widths = rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("width")).count()
    most = widths.orderBy(F.col("count").desc(), F.col("width").desc()).first()
    return most["width"] if most else 0


def on_grid(vectors: pa.Array, width: int, steps: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those in whole steps, rounded down, a row each.

    A usable vector has ``width`` entries, all of them finite numbers. Entries of more
    than ``largest`` steps count as that many.
    """
    starts, flat = vectors.offsets.to_numpy(), vectors.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    usable = (vectors.is_valid().to_numpy(zero_copy_only=False) & (np.diff(starts) == width)
              & (bad[starts[1:]] == bad[starts[:-1]]))
    picked = flat[starts[:-1][usable][:, None] + np.arange(width)]
    return usable, np.clip(np.floor(steps * picked), -largest, largest).astype(np.int64)
