"""Operators over recorded API responses.

A response row is ``(request columns, status, body, error, polled_at)``.
These operators decide which responses count (status rules, repeated rows,
run-level failure) and pick one response per key.  All are DataFrame
expressions; the only shuffles are the ones the key demands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.functions import json as J


def distinct_requests(df: DataFrame, key: str = "request_id") -> DataFrame:
    """Rows repeated with the same request id are copies: keep one of each."""
    return df.dropDuplicates([key])


def skip_failed(df: DataFrame, status: str = "status") -> DataFrame:
    """Keep only responses whose status is exactly 200 (null status dropped)."""
    return df.filter(F.col(status) == 200)


def success_flag(status: Column) -> Column:
    """False when there was no response or the status is 400-599, true otherwise."""
    return status.isNotNull() & ~status.between(400, 599)


def require_success(df: DataFrame, status: str = "status") -> DataFrame:
    """Tag each response with ``ok``: usable, or an error that must fail its run."""
    return df.withColumn("ok", success_flag(F.col(status)))


def default_on_failure(status: Column, value: Column, default: Column | int = 0) -> Column:
    """``value`` for a status-200 response, else ``default`` (null status included)."""
    d = default if isinstance(default, Column) else F.lit(default)
    return F.when(status == 200, value).otherwise(d)


def body_failure(status: Column, v: Column, head: str = "response") -> Column:
    """A status-200 response whose body is not JSON or whose ``head`` key is JSON null.

    Such a body makes the reading job raise, failing its whole run.
    """
    return (status == 200) & J.with_value(v, lambda v: v.isNull() | J.is_null(J.get(v, f"$.{head}")))


def drop_failed_runs(df: DataFrame, failed: Column, run: str = "run_id") -> DataFrame:
    """Remove every row of a run in which any row is ``failed``.

    The failed-run keys are a distinct set, usually tiny; AQE broadcasts it
    when it is small and splits a skewed run on the probe side otherwise.
    """
    bad = df.filter(failed).select(run).distinct()
    return df.join(bad, run, "left_anti")


def failed_runs(df: DataFrame, failed: Column, subject: str, run: str = "run_id") -> DataFrame:
    """One row per failed run: its first failing request, what that asked for, why it fails, and how many do.

    ``df`` holds one row per request. The reason is ``not JSON`` or, for a body
    whose ``response`` is null, ``null response``.
    """
    reason = F.when(J.is_json("body"), "null response").otherwise("not JSON").alias("reason")
    return (
        df.filter(failed)
        .groupBy(run)
        .agg(
            F.min_by(F.struct("request_id", subject, reason), F.struct("polled_at", "request_id")).alias("first"),
            F.count(F.lit(1)).alias("failures"),
        )
        .select(run, "first.*", "failures")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the least ``order`` tuple; later rows never replace it.

    A hash aggregate with partial (map-side) ``min_by`` on a struct, so each
    task sends at most one candidate per key to the shuffle, whatever the skew.
    """
    return _pick_per_key(df, keys, order, cols, F.min_by)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (newest wins)."""
    return _pick_per_key(df, keys, order, cols, F.max_by)


def _pick_per_key(df, keys, order, cols, pick) -> DataFrame:
    keys = list(keys)
    cols = [c for c in (cols if cols is not None else df.columns) if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(pick(packed, ordering).alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def players_of(v: Column) -> Column:
    """``response.players`` as array<variant>; null when absent, null or not an array."""
    return J.as_array(J.get(v, "$.response.players"))


def is_profile_hit(status: Column, v: Column) -> Column:
    """A profile probe hit: status 200, JSON body, non-empty ``response.players`` array."""
    return F.coalesce((status == 200) & (F.size(players_of(v)) > 0), F.lit(False))
