"""How invoices turn into reported cost: where each went, when it came, what is still due."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbridge.functions.rounding import exact_ratio
from costbridge.schemas import COST_REQUIRED, LANE_WEEK
from costbridge.session import shared_dir

REJECTED = "Rejected"
REPEATED = "Repeated copy"
SECOND = "Second invoice"
NO_SHIPMENT = "No accepted shipment"
UNPLANNED = "Unplanned lane-week"
REPORTED = "Reported"
STAGES = [REJECTED, REPEATED, SECOND, NO_SHIPMENT, UNPLANNED, REPORTED]

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def reconcile_source_to_report(raw: DataFrame, costs: DataFrame, shipments: DataFrame,
                               plan: DataFrame) -> DataFrame:
    """Rows and cost of the raw invoice feed by the stage at which each row left it.

    ``costs``, ``shipments`` and ``plan`` are the accepted tables. Copies of a
    row are counted, not ranked, so a row sent very often stays cheap.
    """
    valid = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in COST_REQUIRED))
    money = F.col("total_cost")
    rejected = raw.where(~valid).select(F.lit(REJECTED).alias("stage"), F.lit(1).alias("n"), money.alias("cost"))
    copies = raw.where(valid).groupBy(*raw.columns).agg((F.count(F.lit(1)) - 1).alias("_more"))
    repeated = copies.select(F.inline(F.array(
        F.struct(F.lit(REPEATED).alias("stage"), F.col("_more").alias("n"), (money * F.col("_more")).alias("cost")),
        F.struct(F.lit(SECOND).alias("stage"), F.lit(1).cast("long").alias("n"),
                 (money * F.lit(1).cast("long")).alias("cost")))))
    # Of the distinct rows, those accepted go on; what stays are second invoices.
    accepted = costs.select(F.lit(SECOND).alias("stage"), F.lit(-1).alias("n"), (-money).alias("cost"))
    planned = plan.select(*LANE_WEEK, F.lit(True).alias("_planned"))
    placed = (costs.select("shipment_id", "total_cost")
              .join(shipments.select("shipment_id", *LANE_WEEK), "shipment_id", "left")
              .join(planned, LANE_WEEK, "left")
              .select(F.when(F.col("week_start").isNull(), NO_SHIPMENT).when(F.col("_planned"), REPORTED)
                      .otherwise(UNPLANNED).alias("stage"), F.lit(1).alias("n"), money.alias("cost")))
    none = raw.sparkSession.createDataFrame([(s, 0) for s in STAGES], "stage string, n int").withColumn(
        "cost", F.lit(0).cast("decimal(18,2)"))
    rows = none
    for part in (rejected, repeated, accepted, placed):
        rows = rows.unionByName(part)
    return rows.groupBy("stage").agg(F.sum("n").cast("long").alias("row_count"),
                                     F.sum("cost").cast("decimal(18,2)").alias("cost"))


def check_reconciled(stages: DataFrame, raw: DataFrame, weekly: DataFrame) -> None:
    """Raise ValueError unless the stages add up to the feed and to the weekly summary."""
    found = stages.agg(F.sum("row_count").alias("rows"), F.sum("cost").alias("cost"),
                       F.sum(F.when(F.col("stage") == REPORTED, F.col("cost"))).alias("reported")).first()
    feed = raw.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("total_cost"), F.lit(0)).alias("cost")).first()
    reported = weekly.agg(F.coalesce(F.sum("actual_cost"), F.lit(0)).alias("cost")).first().cost
    if (found.rows, found.cost, found.reported) != (feed.rows, feed.cost, reported):
        raise ValueError(f"stages {found} do not add up to the feed {feed} and the reported cost {reported}")


def week_cost_development(shipments: DataFrame, costs: DataFrame, late: DataFrame, weeks: int = 26) -> DataFrame:
    """Known cost and coverage of each shipping week, 1 to ``weeks`` weeks after it began.

    ``costs`` are the accepted invoices, ``late`` all valid late ones. A late
    invoice replaces what was known of its shipment from the week in which it
    arrived. Each invoice adds its cost there and takes it back where the next
    one replaces it, so running sums over the weeks give every moment.
    """
    def arrived(invoices: DataFrame, kind: int) -> DataFrame:
        micros = "unix_micros(invoiced_at) - unix_date(week_start) * 86400000000"
        return (invoices.select("shipment_id", "total_cost", "invoiced_at", "invoice_id")
                .join(shipments.select("shipment_id", "week_start"), "shipment_id")
                .withColumn("kind", F.lit(kind))
                .withColumn("at", F.expr(f"greatest(1, ({micros}) div {WEEK_MICROS} + 1)")))

    # At most one late invoice a week of each shipment counts, the latest.
    latest = arrived(late, 1).groupBy("shipment_id", "week_start", "kind", "at").agg(
        F.max_by("total_cost", F.struct("invoiced_at", "invoice_id")).alias("total_cost"))
    known = arrived(costs, 0).select(latest.columns).unionByName(latest)
    following = F.lead("at").over(Window.partitionBy("shipment_id").orderBy("kind", "at"))
    steps = (known.withColumn("until", following)
             .where(F.col("until").isNull() | (F.col("at") < F.col("until")))
             .select("week_start", F.inline(F.array(
                 F.struct(F.col("at"), F.lit(1).alias("n"), F.col("total_cost").alias("cost")),
                 F.struct(F.col("until").alias("at"), F.lit(-1).alias("n"), (-F.col("total_cost")).alias("cost")))))
             .where(F.col("at").isNotNull())
             .groupBy("week_start", F.least("at", F.lit(weeks + 1)).alias("weeks_elapsed"))
             .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost")))
    every = shipments.groupBy("week_start").agg(F.count(F.lit(1)).alias("shipment_count")).withColumn(
        "weeks_elapsed", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(weeks + 1).cast("long"))))
    by_week = Window.partitionBy("week_start")
    so_far = by_week.orderBy("weeks_elapsed").rowsBetween(Window.unboundedPreceding, 0)
    running = every.join(steps, ["week_start", "weeks_elapsed"], "left").select(
        "week_start", "weeks_elapsed", "shipment_count",
        F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("long").alias("invoiced_shipments"),
        F.coalesce(F.sum("cost").over(so_far), F.lit(0)).cast("decimal(18,2)").alias("known_cost"),
        F.coalesce(F.sum("cost").over(by_week), F.lit(0)).cast("decimal(18,2)").alias("_final"))
    return running.where(F.col("weeks_elapsed") <= weeks).select(
        "week_start", "weeks_elapsed", "shipment_count", "invoiced_shipments", "known_cost",
        exact_ratio("invoiced_shipments", "shipment_count", 1, factor=100).alias("coverage_pct"),
        exact_ratio("known_cost", "_final", 1, num_scale=2, den_scale=2, factor=100).alias("settled_pct"))


def accrue_missing_costs(detail: DataFrame) -> DataFrame:
    """The expected invoice total of each shipment that has none yet.

    Units at the lane's rate, times how the shipping week and then the carrier
    compare with the rates expected so far. A lane without any invoice takes
    its region's rate, then the network's. Everything is fitted on sums per
    week, lane and carrier.
    """
    shared_dir(detail.sparkSession)
    cells = (detail.where(F.col("missing_cost_flag") == 0).groupBy(*LANE_WEEK, "carrier")
             .agg(F.sum("units").alias("units"), F.sum("total_cost").cast("double").alias("cost"))).checkpoint()

    def rates(keys: list[str], name: str) -> DataFrame:
        return cells.groupBy(*keys).agg((F.sum("cost") / F.nullif(F.sum("units"), F.lit(0))).alias(name))

    def factor(rows: DataFrame, key: str, name: str) -> DataFrame:
        ratio = F.sum("cost") / F.nullif(F.sum("expected"), F.lit(0.0))
        return rows.groupBy(key).agg(F.when(ratio > 0, ratio).alias(name))

    lane = rates(["region", "lane"], "lane_rate")
    fitted = cells.join(lane, ["region", "lane"]).withColumn("expected", F.col("units") * F.col("lane_rate"))
    week = factor(fitted, "week_start", "week_factor")
    fitted = fitted.join(week, "week_start").withColumn(
        "expected", F.col("expected") * F.coalesce("week_factor", F.lit(1.0)))
    carrier = factor(fitted, "carrier", "carrier_factor")
    network = rates([], "rate").first().rate
    due = (detail.where(F.col("missing_cost_flag") == 1)
           .join(lane, ["region", "lane"], "left").join(rates(["region"], "region_rate"), "region", "left")
           .join(week, "week_start", "left").join(carrier, "carrier", "left"))
    estimate = (F.col("units") * F.coalesce("lane_rate", "region_rate", F.lit(network), F.lit(0.0))
                * F.coalesce("week_factor", F.lit(1.0)) * F.coalesce("carrier_factor", F.lit(1.0)))
    return due.select("shipment_id", *LANE_WEEK, "units",
                      F.greatest(F.round(estimate, 2), F.lit(0.0)).cast("decimal(18,2)").alias("estimated_cost"))
