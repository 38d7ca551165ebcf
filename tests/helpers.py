"""Test helpers: build tables, run reference SQL in DuckDB, compare row sets."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def write_tables(spark, folder, tables: dict[str, tuple[list, str]]) -> str:
    """Write ``{name: (rows, ddl schema)}`` as ``<folder>/<name>.parquet``; returns the folder."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(sql: str, root: str) -> list[tuple]:
    """Run DuckDB SQL with every ``<root>/<table>.parquet`` as a view of that name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}/**/*.parquet', union_by_name=true)"
                        if os.path.isdir(f"{root}/{f}") else
                        f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect with timestamps as epoch microseconds and dates as epoch days."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        v = v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
        d = v - EPOCH
        return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
    if isinstance(v, dt.date):
        return (v - dt.date(1970, 1, 1)).days
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Equal as multisets of rows, with a readable diff on failure."""
    a, e = Counter(actual), Counter(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.elements())[:5]}; unexpected {list(extra.elements())[:5]}")


def parsed_json_column(rows: list[tuple], pos: int) -> list[tuple]:
    """Rows with the JSON text at ``pos`` re-rendered canonically (sorted keys); JSON null as None."""
    def canon(v):
        if v is None:
            return None
        parsed = json.loads(v)
        return None if parsed is None else json.dumps(parsed, sort_keys=True)
    return [r[:pos] + (canon(r[pos]),) + r[pos + 1:] for r in rows]
