"""The two estimating queries, which have no exact answer: lane cost-per-unit
quantiles against a brute-force rank check, and the lane rate re-forecast
against the held-out weeks after its cut-off."""

from __future__ import annotations

import bisect
import datetime as dt
import os

import pytest

from costbridge.operators import analysis, forecast
from costbridge.plans.review import Review
from tests.compare import rows_of_duck
from tests.conftest import duck_over, data_root
from costbridge.operators.reports_sql import BRIDGE_CTE, REVIEW_CTES
from costbridge.functions.sql_text import with_ctes

CUTOFF = dt.date(2026, 7, 6)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _within_rank(sorted_values: list[float], value: float, q: float) -> bool:
    """Whether ``value`` sits at a 1-based position r of the sorted values
    with |r - q n| <= 0.01 n + 1 (any position holding a tied value counts)."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    if lo > hi:
        return False
    slack = 0.01 * n + 1
    return lo <= q * n + slack and hi >= q * n - slack


def test_quantiles_hold_their_rank(spark, folder):
    review = Review.load(spark, folder)
    got = {(r["region"], r["lane"]): r for r in
           analysis.lane_cost_per_unit_quantiles(review.detail).collect()}
    values = (review.detail.where("shipment_cost_per_unit IS NOT NULL")
              .select("region", "lane", "shipment_cost_per_unit").toPandas())
    groups = {k: sorted(float(v) for v in g["shipment_cost_per_unit"])
              for k, g in values.groupby(["region", "lane"])}
    assert set(got) == set(groups)
    for key, sorted_values in groups.items():
        row = got[key]
        assert row["costed_shipments"] == len(sorted_values)
        assert _within_rank(sorted_values, row["p50_cost_per_unit"], 0.5), key
        assert _within_rank(sorted_values, row["p90_cost_per_unit"], 0.9), key


def test_reforecast_beats_last_value_on_held_out_weeks(spark, folder):
    bridge = Review.load(spark, folder).bridge
    predictions = forecast.reforecast_lane_rate(bridge, CUTOFF)
    rows = predictions.collect()
    keys = [(r["week_start"], r["region"], r["lane"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r["predicted_cost_per_unit"] > 0 for r in rows)

    # Every target is predicted: bridge rows on or after the cut-off with units
    # shipped and no missing cost, as stated in SQL.
    _, targets = rows_of_duck(duck_over(folder), with_ctes(*REVIEW_CTES, BRIDGE_CTE, body=f"""
        SELECT week_start, region, lane FROM bridge
        WHERE week_start >= DATE '{CUTOFF}' AND actual_units > 0
          AND missing_cost_shipments = 0"""))
    assert sorted(tuple(str(v) for v in k) for k in keys) == \
        sorted(tuple(str(v) for v in t) for t in targets)

    score = forecast.mean_absolute_percentage_error(predictions, bridge, CUTOFF).first()
    if score["targets"]:
        assert score["mape"] <= score["naive_mape"] + 1e-12


def test_rate_outliers_split_at_the_lane_median(spark, folder):
    review = Review.load(spark, folder)
    out = analysis.lane_rate_outliers(review.detail, factor=1.5).toPandas()
    values = (review.detail.where("shipment_cost_per_unit IS NOT NULL")
              .select("shipment_id", "region", "lane", "shipment_cost_per_unit").toPandas())
    values["cpu"] = values["shipment_cost_per_unit"].astype(float)
    flagged = set(out["shipment_id"])
    for (region, lane), group in values.groupby(["region", "lane"]):
        mine = out[(out["region"] == region) & (out["lane"] == lane)]
        sorted_values = sorted(group["cpu"])
        if len(mine):
            median = float(mine["lane_median_cost_per_unit"].iloc[0])
            assert _within_rank(sorted_values, median, 0.5), (region, lane)
            assert (mine["lane_median_cost_per_unit"] == median).all()
        else:
            # Nothing flagged: no value may lie above 1.5 times the largest
            # median the sketch could have returned.
            median = sorted_values[min(len(sorted_values) - 1,
                                       int(0.5 * len(sorted_values) + 0.01 * len(sorted_values) + 1))]
        over = set(group.loc[group["cpu"] / median > 1.5, "shipment_id"])
        if len(mine):
            assert over == set(mine["shipment_id"]), (region, lane)
        else:
            assert not over, (region, lane)
    assert flagged <= set(values["shipment_id"])
