"""Restatement equals a rebuild; invariants between reports; plan shape."""

from __future__ import annotations

from pyspark.sql import functions as F

from costbridge.operators.quality import missing_cost_records
from costbridge.plans import jobs
from costbridge.plans.restate import Restatement
from costbridge.plans.review import Review
from tests.compare import diff, rows_of_spark


def test_restated_bridge_equals_rebuild_on_merged_costs(spark, odd_dir):
    restated = Restatement.load(spark, odd_dir)
    rebuilt = Review(restated.before.shipments, restated.merged_costs, restated.before.plan)
    weeks = [r.week_start for r in restated.weeks.collect()]
    want = rebuilt.bridge.where(F.col("week_start").isin(weeks))
    assert diff(rows_of_spark(restated.restated_bridge())[1], rows_of_spark(want)[1]) == []
    still = {r.shipment_id for r in restated.still_missing().collect()}
    before = {r.shipment_id for r in missing_cost_records(restated.before.shipments,
                                                          restated.before.costs).collect()}
    assert still < before


def test_report_invariants(spark, odd_dir):
    review = Review.load(spark, odd_dir)
    assert review.detail.count() == review.shipments.count()
    assert review.plan_actual.count() == review.plan.count()
    missing = review.actuals.agg(F.sum("missing_cost_shipments")).first()[0]
    assert missing == jobs.missing_cost_records(spark, odd_dir).count()
    unplanned = jobs.unplanned_lane_weeks(spark, odd_dir).agg(F.sum("actual_cost")).first()[0]
    total = review.actuals.agg(F.sum("actual_cost")).first()[0]
    weekly = review.weekly.agg(F.sum("actual_cost")).first()[0]
    assert total == weekly + (unplanned or 0)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    before = rows_of_spark(jobs.weekly_wbr_summary(spark, odd_dir))[1]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of_spark(jobs.weekly_wbr_summary(spark, odd_dir))[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert diff(before, after) == []


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_stay_in_the_jvm(spark, odd_dir):
    for name in ["weekly_wbr_summary", "top_variance_drivers", "carrier_mix_shift",
                 "restatement_impact", "data_quality_summary", "late_shipment_records"]:
        text = _plan_text(getattr(jobs, name)(spark, odd_dir))
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                          "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
            assert forbidden not in text, (name, forbidden)


def test_scans_prune_columns_and_push_filters(spark, odd_dir):
    weekly = jobs.weekly_wbr_summary(spark, odd_dir)
    text = weekly._jdf.queryExecution().executedPlan().toString()
    assert "remarks" not in text
    as_of = jobs.weekly_summary_as_of(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(received_at" in as_of and "LessThan(invoiced_at" in as_of


def test_top_k_does_not_sort_everything_in_one_task(spark, odd_dir):
    text = _plan_text(jobs.top_variance_drivers(spark, odd_dir))
    assert "TakeOrderedAndProject" in text


def test_orphan_invoices_do_not_reach_the_detail(spark, odd_dir):
    review = Review.load(spark, odd_dir)
    orphans = jobs.orphan_cost_records(spark, odd_dir).select("shipment_id")
    assert review.detail.join(orphans, "shipment_id").count() == 0


def test_restated_actuals_equal_rebuild_on_hand_made_rows(spark):
    from costbridge.sources.accept import (accept_costs, accept_late_costs, accept_plan,
                                           accept_shipments)
    from tests.builders import cost, frames, plan, shipment
    ships = [shipment("A", "L1->L2", 10), shipment("B", "L1->L2", 20),
             shipment("C", "L3->L4", 5, region="West"), shipment("D", "L3->L4", 7, region="West")]
    costs = [cost("A", "30.00"), cost("C", "12.00"), cost("D", "9.00")]
    late = [cost("A", "35.50", invoice_id=5),      # replaces an invoice
            cost("B", "41.00", invoice_id=6),      # fills a missing one
            cost("Z", "99.00", invoice_id=7)]      # names no shipment
    s, c, p = frames(spark, ships, costs, [plan("L1->L2", 30, "60.00")])
    _, late_df, _ = frames(spark, [], late, [])
    before = Review.from_loads(accept_shipments(s), accept_costs(c), accept_plan(p))
    restated = Restatement(before, accept_late_costs(late_df))
    rebuilt = Review(before.shipments, restated.merged_costs, before.plan)
    assert diff(rows_of_spark(restated.after.actuals)[1], rows_of_spark(rebuilt.actuals)[1]) == []
    lane = {r.lane: r for r in restated.after.actuals.collect()}["L1->L2"]
    assert (lane.costed_units, str(lane.actual_cost), lane.missing_cost_shipments) == \
        (30, "76.50", 0)
