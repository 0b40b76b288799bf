"""Runnable jobs: each reads the input tables from a folder and returns a report.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
caller decides the action (write, collect a small report, stream). Inputs
are Parquet files ``{data_dir}/{table}.parquet`` read under their declared
schemas.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from costbridge import schemas
from costbridge.operators import (analysis, causes, findings, forecast, levels, planning, pricing, quality,
                                  reports, settlement)
from costbridge.plans import pack, refresh
from costbridge.plans.as_of import as_of_review
from costbridge.plans.restate import Restatement, publish_restatement, write_merged_costs
from costbridge.plans.review import Review
from costbridge.session import new_run_dir, shared_dir
from costbridge.sources import accept, export, plain
from costbridge.sources.tables import read_input
from costbridge.streaming import ingest


def _published(spark: SparkSession, loaded: accept.Loaded, name: str) -> DataFrame:
    """Write a feed's accepted table and quarantine to a new folder; the accepted table."""
    return loaded.publish(new_run_dir(spark, "loads"), name)


def load_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted shipments: one record per shipment, the first valid version."""
    return _published(spark, accept.load_shipments(spark, data_dir), "shipments")


def load_actual_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted invoices: one per shipment, the earliest valid invoice."""
    return _published(spark, accept.load_actual_costs(spark, data_dir), "actual_costs")


def load_weekly_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted plan: one row per week, region and lane without conflicting revisions."""
    return _published(spark, accept.load_weekly_plan(spark, data_dir), "weekly_plan")


def shipment_cost_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted shipment with its invoice, a missing-cost flag and cost per unit."""
    return Review.load(spark, data_dir).detail


def lane_week_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, cost and service measures per lane and week."""
    return Review.load(spark, data_dir).actuals


def lane_week_plan_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan row beside its actuals with variances and the volume/rate split."""
    return Review.load(spark, data_dir).plan_actual


def weekly_wbr_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network totals per plan week against plan, with the prior week's cost."""
    return Review.load(spark, data_dir).weekly


def variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, volume and rate variance per planned lane-week."""
    return Review.load(spark, data_dir).bridge


def classify_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bridge row labelled with its main cause."""
    return Review.load(spark, data_dir).drivers


def top_variance_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest absolute lane-week variances, ranked and labelled."""
    return Review.load(spark, data_dir).top_drivers


def region_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly summary per region with each region's prior week."""
    return reports.region_week_summary(Review.load(spark, data_dir).plan_actual)


def lane_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week movement of cost and variance per planned lane."""
    return reports.lane_week_over_week(Review.load(spark, data_dir).bridge)


def weekly_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest absolute lane variances within each week."""
    return reports.weekly_top_drivers(Review.load(spark, data_dir).drivers)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every required column of the three raw inputs."""
    return quality.check_required_columns(read_input(spark, data_dir, "shipments"),
                                          read_input(spark, data_dir, "actual_costs"),
                                          read_input(spark, data_dir, "weekly_plan"))


def duplicate_shipment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment ids on more than one raw shipment row."""
    return quality.duplicate_shipment_ids(read_input(spark, data_dir, "shipments"))


def duplicate_cost_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment ids on more than one raw invoice row."""
    return quality.duplicate_cost_ids(read_input(spark, data_dir, "actual_costs"))


def duplicate_plan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan keys on more than one raw plan row."""
    return quality.duplicate_plan_keys(read_input(spark, data_dir, "weekly_plan"))


def invalid_on_time_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment records with an on-time flag other than 0 or 1."""
    return quality.invalid_on_time_flags(read_input(spark, data_dir, "shipments"))


def missing_cost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted shipments without an accepted invoice."""
    review = Review.load(spark, data_dir)
    return quality.missing_cost_records(review.shipments, review.costs)


def cost_reconciliation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted invoices whose total misses its parts by more than a cent."""
    return quality.cost_reconciliation_issues(accept.load_actual_costs(spark, data_dir).accepted)


def orphan_cost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted invoices that name no accepted shipment."""
    review = Review.load(spark, data_dir)
    return quality.orphan_cost_records(review.shipments, review.costs)


def unplanned_lane_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped lane-weeks without an accepted plan row."""
    review = Review.load(spark, data_dir)
    return quality.unplanned_lane_weeks(review.actuals, review.plan)


def unshipped_plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted plan rows without any accepted shipment."""
    review = Review.load(spark, data_dir)
    return quality.unshipped_plan_rows(review.plan, review.shipments)


def plan_rate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows whose quoted rate differs from planned cost per unit."""
    return quality.plan_rate_mismatches(accept.load_weekly_plan(spark, data_dir).accepted)


def quality_results(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The rows of every input check, by check name."""
    review = Review.load(spark, data_dir)
    raw = {name: read_input(spark, data_dir, name)
           for name in ("shipments", "actual_costs", "weekly_plan")}
    return {
        "required_column_nulls": quality.check_required_columns(
            raw["shipments"], raw["actual_costs"], raw["weekly_plan"]),
        "duplicate_shipment_ids": quality.duplicate_shipment_ids(raw["shipments"]),
        "duplicate_cost_ids": quality.duplicate_cost_ids(raw["actual_costs"]),
        "duplicate_plan_keys": quality.duplicate_plan_keys(raw["weekly_plan"]),
        "invalid_on_time_flags": quality.invalid_on_time_flags(raw["shipments"]),
        "missing_cost_records": quality.missing_cost_records(review.shipments, review.costs),
        "cost_reconciliation_issues": quality.cost_reconciliation_issues(review.costs),
        "orphan_cost_records": quality.orphan_cost_records(review.shipments, review.costs),
        "unplanned_lane_weeks": quality.unplanned_lane_weeks(review.actuals, review.plan),
        "unshipped_plan_rows": quality.unshipped_plan_rows(review.plan, review.shipments),
        "plan_rate_mismatches": quality.plan_rate_mismatches(review.plan),
    }


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scorecard row per input check with its violation count."""
    review = Review.load(spark, data_dir)
    return quality.data_quality_scorecard(
        read_input(spark, data_dir, "shipments"), read_input(spark, data_dir, "actual_costs"),
        read_input(spark, data_dir, "weekly_plan"), review.shipments, review.costs, review.plan)


def latest_week_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly summary row of the latest week with shipments."""
    return findings.latest_week_snapshot(Review.load(spark, data_dir).weekly)


def worst_variance_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week with the most unfavourable cost variance."""
    return findings.worst_variance_week(Review.load(spark, data_dir).weekly)


def top_operating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten drivers among lane-weeks with complete cost."""
    return findings.top_operating_drivers(Review.load(spark, data_dir).drivers)


def variance_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each over-plan lane's share of its week's unfavourable variance."""
    return findings.variance_concentration(Review.load(spark, data_dir).bridge)


def recurring_rate_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lanes labelled rate pressure in two or more weeks."""
    return findings.recurring_rate_pressure(Review.load(spark, data_dir).drivers)


def plan_accuracy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lane, how far the planned cost per unit has missed the realised rate."""
    return findings.plan_accuracy_history(Review.load(spark, data_dir).bridge)


def publish_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, shipments missing cost and whether the week may be published."""
    return findings.publish_readiness(Review.load(spark, data_dir).actuals)


def carrier_week_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, cost and service per carrier within each lane-week."""
    return analysis.carrier_week_actuals(Review.load(spark, data_dir).detail)


def carrier_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's unit share of its lane-week and its move from the lane's prior week."""
    review = Review.load(spark, data_dir)
    return analysis.carrier_mix_shift(analysis.carrier_week_actuals(review.detail), review.actuals)


def accessorial_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lane-week's invoiced cost split into linehaul, fuel and accessorial."""
    return analysis.accessorial_share(Review.load(spark, data_dir).detail)


def late_vs_on_time_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per unit and accessorials of late against on-time shipments per lane."""
    return analysis.late_vs_on_time_cost(Review.load(spark, data_dir).detail)


def transit_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transit delay per lane and carrier, and flags that disagree with the days."""
    return analysis.transit_delay_profile(Review.load(spark, data_dir).shipments)


def accrual_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, reported cost resting on accrued invoices."""
    return analysis.accrual_exposure(Review.load(spark, data_dir).detail)


def late_shipment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment records that arrived after their week's review was built."""
    return analysis.late_shipment_records(read_input(spark, data_dir, "shipments"))


def lane_cost_per_unit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of shipment cost per unit per lane."""
    return analysis.lane_cost_per_unit_quantiles(Review.load(spark, data_dir).detail)


def lane_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costed shipments far above their lane's median cost per unit."""
    return analysis.lane_rate_outliers(Review.load(spark, data_dir).detail)


def reforecast_lane_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast lane cost per unit for the weeks after the cut-off from earlier actuals."""
    return forecast.reforecast_lane_rate(Review.load(spark, data_dir).bridge)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier over the whole period: lanes, volume, unit cost, service and accessorials."""
    return analysis.carrier_scorecard(Review.load(spark, data_dir).detail)


def invoice_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from shipping to invoicing per lane and carrier."""
    review = Review.load(spark, data_dir)
    return analysis.invoice_lag_profile(review.shipments, review.costs)


def variance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variance bridge summed per lane-week, region-week, network week and period."""
    return reports.variance_rollup(Review.load(spark, data_dir).bridge)


def dual_driver_lane_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully costed lane-weeks over plan from both volume and rate."""
    return analysis.dual_driver_lane_weeks(Review.load(spark, data_dir).bridge)


def upsert_late_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted costs with late invoices merged in, written to a new folder."""
    restated = Restatement.load(spark, data_dir)
    return write_merged_costs(spark, restated, new_run_dir(spark, "merged-costs"))


def restate_late_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variance bridge of the weeks late invoices touch, rebuilt on merged costs."""
    return publish_restatement(spark, data_dir, new_run_dir(spark, "restatement"))


def restated_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly summary on merged costs, as it should be republished."""
    return Restatement.load(spark, data_dir).rebuilt.weekly


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lane-weeks whose cost or missing count the late invoices change."""
    return Restatement.load(spark, data_dir).impact()


def restated_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten drivers ranked again on merged costs."""
    return Restatement.load(spark, data_dir).rebuilt.top_drivers


def restated_missing_cost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted shipments still without an invoice after late invoices."""
    return Restatement.load(spark, data_dir).still_missing()


def refresh_reporting_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the whole pack in a new run folder; the weekly summary."""
    run = pack.refresh_reporting_pack(spark, data_dir, f"{shared_dir(spark)}/reporting-pack")
    return pack.read_pack_report(spark, run, "weekly_wbr_summary")


def publish_weekly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the whole pack; the weekly commentary, released or held as drafts."""
    run = pack.refresh_reporting_pack(spark, data_dir, f"{shared_dir(spark)}/reporting-pack")
    return pack.read_pack_report(spark, run, "weekly_commentary")


def weekly_review_from_csv(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The weekly summary from plain CSV feeds, whose line order stands for receipt times.

    Accepted and quarantined lines, the weekly summary, the variance bridge and
    the top drivers are written to a new folder.
    """
    run = new_run_dir(spark, "plain-review")
    loads = plain.load_feeds(spark, feed_dir, f"{run}/feeds")
    review = Review(*[load.publish(f"{run}/inputs", name) for load, name in zip(
        loads, ("shipments", "actual_costs", "weekly_plan"))])
    # The three reports share the lane-week sums, so shipments meet their invoices once.
    review.sums.write.parquet(f"{run}/lane_week_sums")
    review = review.with_costs(review.costs, spark.read.schema(review.sums.schema).parquet(f"{run}/lane_week_sums"))
    export.export_report_csv(review.bridge, f"{run}/csv/variance_bridge", reports.bridge_order())
    export.export_report_csv(review.top_drivers, f"{run}/csv/top_variance_drivers", ["variance_rank"])
    path = export.export_report_csv(review.weekly, f"{run}/csv/weekly_wbr_summary", ["week_start"])
    return export.read_report_csv(spark, path, review.weekly.schema)


def reconcile_source_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every invoiced dollar went between the raw feed and the weekly summary."""
    review, raw = Review.load(spark, data_dir), read_input(spark, data_dir, "actual_costs")
    path = new_run_dir(spark, "reconciliation")
    settlement.reconcile_source_to_report(raw, review.costs, review.shipments, review.plan).write.parquet(path)
    stages = spark.read.parquet(path)
    settlement.check_reconciled(stages, raw, review.weekly)
    return stages


def draft_weekly_plan(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2026, 7, 6)) -> DataFrame:
    """A drafted plan for the quarter from ``cutoff`` on, written in the layout of the weekly plan."""
    review = Review.load(spark, data_dir)
    path = f"{new_run_dir(spark, 'plan-drafts')}/weekly_plan.parquet"
    planning.draft_weekly_plan(review.actuals, review.plan, cutoff).write.parquet(path)
    return spark.read.parquet(path)


def year_end_outlook(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 7, 6),
                     first_week: dt.date = dt.date(2026, 1, 5),
                     last_week: dt.date = dt.date(2026, 12, 28)) -> DataFrame:
    """Where each lane's cost for the year will close against its plan, from records known when ``as_of`` began."""
    known = as_of_review(spark, data_dir, dt.datetime.combine(as_of, dt.time(), dt.timezone.utc))
    return planning.year_end_outlook(known.plan_actual, settlement.accrue_missing_costs(known.detail), as_of,
                                     first_week, last_week,
                                     planning.invoice_chances(known.shipments, known.costs, as_of))


def accrue_missing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected cost of each shipment without an invoice."""
    return settlement.accrue_missing_costs(Review.load(spark, data_dir).detail)


def week_cost_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each shipping week's cost built up as invoices and corrections came in."""
    review, late = Review.load(spark, data_dir), read_input(spark, data_dir, "late_costs")
    return settlement.week_cost_development(review.shipments, review.costs,
                                            late.where(accept.all_present(schemas.COST_REQUIRED)))


def explain_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each lane's cost per unit moved since its previous week."""
    return pricing.explain_rate_change(Review.load(spark, data_dir).detail)


def carrier_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's price level against the others on the same lanes."""
    return pricing.carrier_rate_index(Review.load(spark, data_dir).detail)


def constant_currency_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variance bridge with the effect of exchange rates set apart."""
    review = Review.load(spark, data_dir)
    rates = pricing.planning_rates(read_input(spark, data_dir, "exchange_rates"), review.plan)
    return pricing.constant_currency_bridge(review.bridge, review.shipments, review.costs,
                                            read_input(spark, data_dir, "billed_amounts"), rates)


def cost_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight cost per mile of each route and ship mode."""
    return pricing.cost_per_mile(Review.load(spark, data_dir).detail,
                                 read_input(spark, data_dir, "lane_distances"))


def refresh_changed_weeks(spark: SparkSession, data_dir: str,
                          published_at: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """A review published at ``published_at``, brought up to date in the weeks that later records touch."""
    return refresh.refresh_changed_weeks(spark, data_dir, new_run_dir(spark, "refreshed"), published_at)


def lane_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when and by how much each lane's cost per unit has stood at its levels."""
    return levels.lane_rate_shifts(Review.load(spark, data_dir).actuals)


def locate_weekly_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrowest combinations of region, lane, carrier and mode that carry a tenth of a week's rate overrun."""
    review = Review.load(spark, data_dir)
    path = new_run_dir(spark, "overruns")
    causes.rate_overruns(review.detail, review.plan).write.parquet(path)
    return causes.locate_weekly_overrun(spark.read.parquet(path))


def explain_weekly_cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the network's weekly cost moved since the prior week."""
    return causes.explain_weekly_cost_change(Review.load(spark, data_dir).detail)


def accessorial_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words in the sites' remarks go with extra accessorial charges and late arrival."""
    review = Review.load(spark, data_dir)
    return causes.accessorial_causes(review.shipments, review.costs)


def lane_capacity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly volume above which each lane's cost per unit starts to rise."""
    return levels.lane_capacity_thresholds(Review.load(spark, data_dir).actuals)


def _exported(spark: SparkSession, data_dir: str, name: str, df: DataFrame, order: list,
              schema) -> DataFrame:
    path = export.export_report_csv(df, f"{new_run_dir(spark, 'exports')}/{name}", order)
    return export.read_report_csv(spark, path, schema)


def export_weekly_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly summary as one ordered CSV file, read back under its schema."""
    weekly = Review.load(spark, data_dir).weekly
    return _exported(spark, data_dir, "weekly_wbr_summary", weekly, ["week_start"], weekly.schema)


def export_variance_bridge_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variance bridge as one ordered CSV file, read back under its schema."""
    bridge = Review.load(spark, data_dir).bridge
    return _exported(spark, data_dir, "variance_bridge", bridge, reports.bridge_order(),
                     bridge.schema)


def export_top_drivers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten drivers as one CSV file in rank order, read back under its schema."""
    top = Review.load(spark, data_dir).top_drivers
    return _exported(spark, data_dir, "top_variance_drivers", top, ["variance_rank"], top.schema)


def weekly_summary_as_of(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
                         ) -> DataFrame:
    """The weekly summary as it stood at ``as_of``, from records received before it."""
    return as_of_review(spark, data_dir, as_of).weekly


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """An analyst's SQL over the accepted tables and the report views."""
    return pack.sql_over_views(spark, Review.load(spark, data_dir))


def inspect_core_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five core reads, in order, as one relation of JSON rows."""
    return pack.inspect_core_queries(Review.load(spark, data_dir))


def _streamed(spark: SparkSession, data_dir: str, progress_dir: str, *feeds: str, costs: DataFrame | None = None
              ) -> list[accept.Loaded]:
    """Stream what has arrived of the feeds into their tables; all rows received so far."""
    sources = {feed: ingest.feed_path(data_dir, feed) for feed in feeds}
    return list(ingest.catch_up(spark, sources, progress_dir, costs=costs).values())


def stream_shipment_ingest(spark: SparkSession, data_dir: str,
                           progress_dir: str | None = None) -> DataFrame:
    """Stream the shipment feed into its accepted table and quarantine; the table.

    Every stream job goes on from the progress and the tables that an earlier run
    left in ``progress_dir``; without one it starts a new folder and reads from the start.
    """
    return _streamed(spark, data_dir, progress_dir or new_run_dir(spark, "streams"), "shipments")[0].accepted


def stream_cost_ingest(spark: SparkSession, data_dir: str,
                       progress_dir: str | None = None) -> DataFrame:
    """Stream the invoice feed into its accepted table and quarantine; the table."""
    return _streamed(spark, data_dir, progress_dir or new_run_dir(spark, "streams"), "actual_costs")[0].accepted


def stream_late_cost_upsert(spark: SparkSession, data_dir: str,
                            progress_dir: str | None = None) -> DataFrame:
    """Stream late invoices into the cost table, which starts as the accepted costs; the table."""
    return _streamed(spark, data_dir, progress_dir or new_run_dir(spark, "streams"), "late_costs",
                     costs=accept.load_actual_costs(spark, data_dir).accepted)[0].accepted


def stream_lane_week_actuals(spark: SparkSession, data_dir: str,
                             progress_dir: str | None = None) -> DataFrame:
    """Lane-week actuals, kept current by each batch of shipments and invoices."""
    folder = progress_dir or new_run_dir(spark, "streams")
    _streamed(spark, data_dir, folder, "shipments", "actual_costs")
    return reports.actuals_from_sums(ingest.lane_week_sums(spark, folder))


def stream_publish_readiness(spark: SparkSession, data_dir: str,
                             progress_dir: str | None = None) -> DataFrame:
    """Weekly publish readiness, kept current by each batch of shipments and invoices."""
    return findings.publish_readiness(stream_lane_week_actuals(spark, data_dir, progress_dir))
