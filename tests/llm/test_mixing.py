from collections import defaultdict

import numpy as np
import pytest

from kilowave.llm import mixing
from tests.llm.samples import documents


@pytest.mark.parametrize("group_rows", [5_000, 40])
def test_sources_meet_their_targets(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    docs = documents(spark, 600)
    rows = mixing.mix(docs).collect()
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(7)).collect())
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r["taken"] == r["size"] * r["copies"] and 0 <= r["copies"] <= 3
        name = source[r["doc_id"]]
        taken[name], target[name], size[name] = taken[name] + r["taken"], r["target"], r["source_size"]
    total = sum(size.values())
    assert list(target[s] for s in sorted(target)) == pytest.approx([total * k / 6 for k in (1, 2, 3)])
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)


def test_targets_stop_at_three_times_the_source(spark):
    rows = [(1, "w " * 10, "a"), (2, "w " * 10, "b"), (3, "w " * 1000, "c"), (4, "w " * 500, None)]
    got = {r["doc_id"]: r["target"] for r in mixing.mix(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[1] == 30 and got[2] == 30
    assert got[3] == pytest.approx(1460 * 3 / 4) and got[4] == pytest.approx(1460 / 4)


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(0)
    p, size = rng.random(500), rng.integers(1, 900, 500)
    flown = mixing.fly(p, size, rng)
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert flown.sum() == pytest.approx(p.sum()) and flown @ size == pytest.approx(p @ size)
