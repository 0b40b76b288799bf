"""The weekly review pack: load, check, report, publish, and ad hoc SQL.

A refresh writes every run to its own new folder below the pack folder and
marks it complete last, so readers always see one whole run: the latest
complete run is the current pack and earlier runs are no longer read. No
file of an earlier run is touched, and two runs on the same inputs write
identical reports.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbridge.operators import findings, quality, reports
from costbridge.plans.review import Review
from costbridge.sources.accept import accept_costs, accept_plan, accept_shipments
from costbridge.sources.export import export_report_csv
from costbridge.sources.tables import read_input

COMPLETE_MARKER = "_PACK_COMPLETE"

# The reports a pack run publishes, in the order an analyst reads them: first
# whether the inputs and weeks may be relied on, then the review itself.
PACK_REPORTS = ["data_quality_summary", "publish_readiness", "weekly_wbr_summary",
                "variance_bridge", "top_variance_drivers", "missing_cost_records",
                "cost_reconciliation_issues", "weekly_commentary"]
# Reports with a row per shipment or invoice; they grow with the feeds.
DETAIL_REPORTS = ["missing_cost_records", "cost_reconciliation_issues"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_pack_run(pack_dir: str) -> str:
    """A new run folder; names sort by start time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{pack_dir.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def latest_pack_run(spark: SparkSession, pack_dir: str) -> str | None:
    """The latest run folder of ``pack_dir`` that was marked complete."""
    fs, root = _fs(spark, pack_dir)
    if not fs.exists(root):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(root)
                    if s.isDirectory() and s.getPath().getName().startswith("run-")), reverse=True)
    for run in (f"{pack_dir.rstrip('/')}/{name}" for name in names):
        marker_fs, marker = _fs(spark, f"{run}/{COMPLETE_MARKER}")
        if marker_fs.exists(marker):
            return run
    return None


def core_reads(review: Review) -> dict[str, tuple[DataFrame, list]]:
    """The five core reads of the review with their report order."""
    return {
        "weekly_wbr_summary": (review.weekly, ["week_start"]),
        "variance_bridge": (review.bridge, reports.bridge_order()),
        "top_variance_drivers": (review.top_drivers, ["variance_rank"]),
        "missing_cost_records": (quality.missing_cost_records(review.shipments, review.costs),
                                 quality.missing_cost_order()),
        "cost_reconciliation_issues": (quality.cost_reconciliation_issues(review.costs),
                                       ["shipment_id"]),
    }


def refresh_reporting_pack(spark: SparkSession, folder: str, pack_dir: str,
                           fmt: str = "parquet") -> str:
    """Rebuild the whole pack from the three inputs in ``folder``.

    1. Load each input under its declared schema; write accepted rows, shipments
       and invoices in buckets that join without a shuffle, and the quarantine, and
       run the input checks.
    2. Join shipments to invoices once and write the lane-week actuals and
       their comparison with the plan. The reports are built from these written
       tables, so a lost executor recomputes from them, not from the raw feeds.
    3. Write each report as Parquet and as ordered CSV, in one file but for the
       reports that grow with the feeds. Commentary is released for weeks
       whose shipments all have a cost and held as a draft for the others.
    4. Mark the run complete. Returns the run folder.
    """
    run = new_pack_run(pack_dir)

    def written(df: DataFrame, path: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{run}/{path}")
        return spark.read.schema(df.schema).parquet(f"{run}/{path}")

    raw = {name: read_input(spark, folder, name, fmt)
           for name in ("shipments", "actual_costs", "weekly_plan")}
    shipments = accept_shipments(raw["shipments"]).publish_bucketed(f"{run}/inputs", "shipments")
    costs = accept_costs(raw["actual_costs"]).publish_bucketed(f"{run}/inputs", "actual_costs")
    plan = accept_plan(raw["weekly_plan"]).publish(f"{run}/inputs", "weekly_plan")

    def publish(name: str, df: DataFrame, order: list) -> DataFrame:
        report = written(df, f"reports/{name}")
        export_report_csv(report, f"{run}/csv/{name}", order, single_file=name not in DETAIL_REPORTS,
                          mode="errorifexists")
        return report

    scorecard = quality.data_quality_scorecard(*raw.values(), shipments, costs, plan)
    publish("data_quality_summary", scorecard, scorecard.columns[:1])
    review = Review(shipments, costs, plan)
    review.actuals = written(review.actuals, "lane_weeks/actuals")
    review.plan_actual = written(review.plan_actual, "lane_weeks/plan_actual")
    readiness = publish("publish_readiness", findings.publish_readiness(review.actuals), ["week_start"])
    for name, (df, order) in core_reads(review).items():
        publish(name, df, order)
    commentary = publish("weekly_commentary", findings.weekly_commentary(
        review.weekly, readiness, review.drivers), ["week_start"])
    for part, ready in (("released", True), ("drafts", False)):
        commentary.where(F.col("publish_ready") == ready).write.mode("errorifexists").parquet(
            f"{run}/commentary/{part}")
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode(
        "errorifexists").text(f"{run}/{COMPLETE_MARKER}")
    return run


def read_pack_report(spark: SparkSession, run: str, name: str) -> DataFrame:
    """A report of a pack run, as written."""
    return spark.read.parquet(f"{run}/reports/{name}")


def register_views(spark: SparkSession, review: Review, prefix: str = "") -> list[str]:
    """Expose the three accepted tables and eight report views by name."""
    views = {
        "shipments": review.shipments,
        "actual_costs": review.costs,
        "weekly_plan": review.plan,
        "shipment_cost_detail": review.detail,
        "lane_week_actuals": review.actuals,
        "lane_week_plan_actual": review.plan_actual,
        "weekly_wbr_summary": review.weekly,
        "variance_bridge": review.bridge,
        "top_variance_drivers": review.top_drivers,
        "missing_cost_records": quality.missing_cost_records(review.shipments, review.costs),
        "cost_reconciliation_issues": quality.cost_reconciliation_issues(review.costs),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]


# An analyst's question over the views: per week, plan against actual next to
# the shipments still lacking an invoice, as listed in the missing-cost records.
EXAMPLE_VIEW_SQL = """
SELECT w.week_start, w.planned_cost, w.actual_cost, w.cost_variance,
       w.missing_cost_shipments, coalesce(m.records, 0) AS missing_cost_records
FROM weekly_wbr_summary w
LEFT JOIN (SELECT week_start, count(*) AS records FROM missing_cost_records
           GROUP BY week_start) m ON m.week_start = w.week_start
"""


def sql_over_views(spark: SparkSession, review: Review, sql: str = EXAMPLE_VIEW_SQL) -> DataFrame:
    """Run analyst SQL against the tables and report views of ``review``."""
    register_views(spark, review)
    return spark.sql(sql)


def inspect_core_queries(review: Review) -> DataFrame:
    """The five core reads in order as one relation of (read_order, read_name,
    row_json), nulls included; :func:`print_core_queries` prints each in report order."""
    parts = [df.select(F.lit(position).alias("read_order"), F.lit(name).alias("read_name"),
                       F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"))
             for position, (name, (df, _)) in enumerate(core_reads(review).items(), start=1)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    # The report's own key spreads the rows of a long report over several tasks.
    return out.orderBy("read_order", "row_json")


def print_core_queries(review: Review, rows: int = 20) -> None:
    """Print the five core reads in order, as an analyst inspects them."""
    for name, (df, order) in core_reads(review).items():
        print(f"-- {name}")
        df.orderBy(*order).show(rows, truncate=False)
