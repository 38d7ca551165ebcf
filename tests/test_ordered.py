"""Order-dependent operators against plain loops, with chunks far smaller than the groups."""

from __future__ import annotations

import pytest

from feedflow.operators.ordered import running_max_before


@pytest.mark.parametrize("size", [1, 7, 1_000_000])
def test_running_max_is_the_same_for_any_chunk_size(spark, size):
    rows = [(g, i, (i * 37 + g) % 101 if i % 5 else None) for g in (0, 1) for i in range(60) if i % 11]
    want, best = {}, {}
    for g, i, v in rows:
        want[g, i] = best.get(g)
        if v is not None:
            best[g] = max(v, best.get(g, v))
    df = spark.createDataFrame(rows, "g int, i long, v int")
    got = running_max_before(df, "g", "i", "v", "m", rows_per_chunk=size).collect()
    assert {(r["g"], r["i"]): r["m"] for r in got} == want
