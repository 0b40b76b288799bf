"""Accepted tables in buckets join as they lie."""

from __future__ import annotations

from costbridge.operators import reports
from costbridge.sources import accept


def test_bucketed_tables_join_without_a_shuffle(spark, odd_dir, tmp_path):
    ships, costs = accept.load_shipments(spark, odd_dir), accept.load_actual_costs(spark, odd_dir)
    want = reports.shipment_cost_detail(ships.accepted, costs.accepted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        detail = reports.shipment_cost_detail(ships.publish_bucketed(str(tmp_path), "shipments"),
                                              costs.publish_bucketed(str(tmp_path), "actual_costs"))
        plan = detail._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert detail.exceptAll(want).count() == want.exceptAll(detail).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert accept.read_accepted(spark, str(tmp_path / "shipments"), ships.accepted.schema).count() == want.count()
