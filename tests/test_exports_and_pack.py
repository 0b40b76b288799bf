"""CSV exports read back to the same rows; a pack refresh is repeatable."""

from __future__ import annotations

import csv
from costbridge.plans import pack
from costbridge.plans.review import Review
from tests.compare import diff, rows_of_spark


def test_refresh_twice_gives_identical_reports(spark, small_dir, tmp_path):
    pack_dir = str(tmp_path / "pack")
    first = pack.refresh_reporting_pack(spark, small_dir, pack_dir)
    second = pack.refresh_reporting_pack(spark, small_dir, pack_dir)
    assert first != second
    assert pack.latest_pack_run(spark, pack_dir) == second
    for name in pack.PACK_REPORTS:
        a = rows_of_spark(pack.read_pack_report(spark, first, name))[1]
        b = rows_of_spark(pack.read_pack_report(spark, second, name))[1]
        assert diff(a, b) == []
    weekly = pack.read_pack_report(spark, second, "weekly_wbr_summary")
    assert diff(rows_of_spark(weekly)[1], rows_of_spark(Review.load(spark, small_dir).weekly)[1]) == []


def test_sql_over_views(spark, small_dir):
    review = Review.load(spark, small_dir)
    out = pack.sql_over_views(spark, review, "SELECT count(*) AS n FROM variance_bridge")
    assert out.first().n == review.bridge.count()
    assert spark.sql("SELECT count(*) FROM top_variance_drivers").first()[0] == 10
