"""Player-count forecast: error within its bound, and no use of test-span readings."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedflow.plans import players


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_forecast_error_within_bound(spark, request, name):
    root = request.getfixturevalue(name)
    forecasts = players.player_count_forecast(spark, root)
    assert forecasts.count() > 0
    assert players.forecast_error(spark, root, forecasts) <= 0.2


def test_forecast_ignores_test_span_readings(spark, sf001, tmp_path):
    polls = pq.read_table(f"{sf001}/count_polls.parquet")
    rows = polls.to_pylist()
    t_max = max(r["polled_at"] for r in rows if r["status"] == 200)
    start = t_max - dt.timedelta(days=7)
    for r in rows:
        if r["polled_at"] >= start and r["body"]:
            try:
                body = json.loads(r["body"])
                body["response"]["player_count"] *= 10  # made-up counts, only inside the test span
                r["body"] = json.dumps(body)
            except (ValueError, KeyError, TypeError):
                pass
    pq.write_table(pa.Table.from_pylist(rows, schema=polls.schema), tmp_path / "count_polls.parquet")
    titles = pq.read_table(f"{sf001}/game_titles.parquet")
    pq.write_table(titles, tmp_path / "game_titles.parquet")
    a = sorted(players.player_count_forecast(spark, sf001).collect())
    b = sorted(players.player_count_forecast(spark, str(tmp_path)).collect())
    assert [(r["appid"], r["hour"]) for r in a] == [(r["appid"], r["hour"]) for r in b]
    assert all(abs(x["forecast"] - y["forecast"]) <= 1e-9 * max(1.0, abs(x["forecast"])) for x, y in zip(a, b))
