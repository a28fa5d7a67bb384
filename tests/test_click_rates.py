"""Predicted click rates against Newton's method over the same made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from adpulse.plans.click_rates import PLACEMENT, predicted_click_rates

SCHEMA = "advertiser_id string, area_id string, terminal_id string, position string, view_type int, date string"


def effects(past: list[tuple]) -> dict:
    """The constant (under None) and the effect of each column's values."""
    place = {None: 0}
    for row in past:
        for key in enumerate(row[:4]):
            place.setdefault(key, len(place))
    x = np.zeros((len(past), len(place)))
    for i, row in enumerate(past):
        x[i, [0, *(place[k] for k in enumerate(row[:4]))]] = 1
    clicked, found = np.array([row[4] == 2 for row in past]), np.zeros(len(place))
    penalty = np.diag([0.0] + [1.0] * (len(place) - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ found))
        found -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - clicked) + penalty @ found)
    return dict(zip(place, found))


def test_rates_follow_the_days_before(spark):
    rng = np.random.default_rng(4)
    draw = lambda: (*(str(rng.choice(v)) for v in (["a", "b", "", "A"], ["1", "2", ""], ["1.1", "3.1"])), "1")
    past = [(*draw(), int(rng.choice([1, 1, 1, 2])), f"2019010{rng.integers(1, 7)}") for _ in range(300)]
    day = [(*draw(), 1, "20190107") for _ in range(20)] + [("new", "9", "1.1", "1", 2, "20190107")]
    other = [("a", "1", "1.1", "1", v, d) for v, d in ((3, "20190101"), (None, "20190107"), (2, "20190108"))] + [("x", "1", "1.1", "1", 3, "20190107")]
    log = spark.createDataFrame(past + day + other, SCHEMA)
    found = {tuple(r[c] for c in PLACEMENT): r["click_rate"] for r in predicted_click_rates(log, "20190107").collect()}
    own = effects(past)
    expected = {row[:4]: np.exp(own[None] + sum(own.get(k, 0) for k in enumerate(row[:4]))) for row in day}
    assert found == {k: pytest.approx(v, rel=0.01) for k, v in expected.items()}


@pytest.mark.parametrize("past", [[], [1, 1], [2], [3, None]], ids=str)
def test_nothing_to_learn_from(spark, past):
    rows = [("a", "1", "1.1", "1", v, "20190101") for v in past] + [("a", "1", "1.1", "1", 1, "20190107")]
    found = predicted_click_rates(spark.createDataFrame(rows, SCHEMA), "20190107")
    assert found.columns == [*PLACEMENT, "click_rate"] and found.count() == 0
