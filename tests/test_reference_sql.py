"""The item, profile, per-game and health queries against reference SQL.

Each query runs in Spark over the recorded tables and the reference SQL runs
in DuckDB over the same Parquet files; the row sets must be equal.
"""

from __future__ import annotations

import pytest

from feedflow.plans import  profiles
from helpers import assert_same_rows, parsed_json_column, run_sql, spark_rows

# Queries with a JSON text column, compared as parsed JSON: (job, sql, column position).
JSON_CASES = {
    "explode_items": (profiles.explode_players, profiles.PLAYER_ELEMENTS_SQL, 2),
    "first_per_key": (profiles.first_per_key, profiles.FIRST_PROFILES_SQL, 3),
}


@pytest.mark.parametrize("name", sorted(JSON_CASES))
def test_json_columns_match_reference_sql_at_scale(spark, sf001, name):
    job, sql, pos = JSON_CASES[name]
    assert_same_rows(parsed_json_column(spark_rows(job(spark, sf001)), pos), parsed_json_column(run_sql(sql, sf001), pos))


@pytest.mark.parametrize("name", sorted(JSON_CASES))
def test_json_columns_match_reference_sql_on_odd_rows(spark, odd, name):
    job, sql, pos = JSON_CASES[name]
    assert_same_rows(parsed_json_column(spark_rows(job(spark, odd)), pos), parsed_json_column(run_sql(sql, odd), pos))
