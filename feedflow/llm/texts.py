"""Reading text tables, and running Python code over whole texts in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``, a file or a folder of parts."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of consecutive ranges: ``starts[0], starts[0] + 1, ...``, range after range."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cuts a batch between rows so that each piece holds about ``SLICE_BYTES`` of
    ``column``; a longer single text makes a piece of its own."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(batch[column]).to_pylist()):
        if size and size + (n or 0) > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def scan_texts(docs: DataFrame, scan: Callable[..., list], fields: str,
               text: str = "text", keep_text: bool = False, beside: tuple[str, ...] = ()) -> DataFrame:
    """Adds the columns that ``scan`` makes from whole texts.

    ``scan`` takes the UTF-8 bytes of some texts (None where null) and returns
    one sequence per column named in ``fields``, a DDL string. Other columns
    pass through; one with the name of a new column is replaced by it. The text
    itself is returned only with ``keep_text``. Columns named in ``beside`` are
    handed to ``scan`` as further lists and not returned.
    """
    added = T.StructType.fromDDL(fields)
    docs = docs.drop(*[c for c in added.names if c != text])
    kept = [f for f in docs.schema.fields if (keep_text or f.name != text) and f.name not in beside]
    schema = T.StructType(kept + added.fields)
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text):
                made = scan(piece[text].cast(pa.binary()).to_pylist(), *(piece[b].to_pylist() for b in beside))
                columns = [piece[f.name] for f in kept]
                columns += [m.cast(f.type) if isinstance(m, pa.Array) else pa.array(m, f.type)
                            for m, f in zip(made, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)
