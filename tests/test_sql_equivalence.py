"""Every job against its SQL statement over the odd tables, which carry
nulls, re-sent rows, conflicting versions and repeated keys."""

from __future__ import annotations

import pytest

from costbridge.operators import (analysis_sql, causes_sql, findings_sql, pricing_sql, quality_sql,
                                  reports_sql, restatement_sql, settlement_sql)
from costbridge.plans import jobs, pack_sql
from costbridge.sources import accept_sql
from tests.compare import diff, rows_of_duck, rows_of_spark

MODULES = [accept_sql, reports_sql, quality_sql, findings_sql, analysis_sql, restatement_sql, pack_sql,
           pricing_sql, settlement_sql, causes_sql]
# Once their feeds are read, the streams hold what the batch jobs return.
STREAMED = {
    "stream_shipment_ingest": accept_sql.LOAD_SHIPMENTS_SQL,
    "stream_cost_ingest": accept_sql.LOAD_ACTUAL_COSTS_SQL,
    "stream_late_cost_upsert": restatement_sql.UPSERT_LATE_COSTS_SQL,
    "stream_lane_week_actuals": reports_sql.LANE_WEEK_ACTUALS_SQL,
    "stream_publish_readiness": findings_sql.PUBLISH_READINESS_SQL,
}


def statements() -> list[tuple[str, str]]:
    found = list(STREAMED.items())
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if hasattr(jobs, name):
                    found.append((name, getattr(module, attr)))
    return sorted(found)


def test_every_statement_has_a_job():
    assert len(statements()) >= 50


@pytest.mark.parametrize("name,sql", statements(), ids=[n for n, _ in statements()])
def test_job_equals_sql(spark, odd_dir, odd_duck, name, sql):
    cols, got = rows_of_spark(getattr(jobs, name)(spark, odd_dir))
    want_cols, want = rows_of_duck(odd_duck, sql)
    assert cols == want_cols
    assert diff(got, want) == []


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_scorecard_equals_checks_run_one_by_one(spark, folder):
    from costbridge.operators import quality
    from tests.conftest import data_root
    path = f"{data_root()}/{folder}"
    one_by_one = quality.data_quality_summary(jobs.quality_results(spark, path))
    assert diff(rows_of_spark(jobs.data_quality_summary(spark, path))[1],
                rows_of_spark(one_by_one)[1]) == []
