"""Loaders that turn raw feeds into accepted tables plus a quarantine.

The feeds carry re-sends, corrected versions, nulls in required columns and
out-of-domain flags. Each loader classifies every raw row: the accepted row
of each key, or a quarantine reason.

The accepted table, which every report reads, is "valid rows, then the
first row of each key": a ``row_number() = 1`` filter over a window
partitioned by the key, which Spark turns into a group limit applied before
the shuffle as well as after it. Each map task sends at most one row per
key, so a key re-sent millions of times (a feed replaying one shipment)
never lands whole on one reducer, and the shuffle on the key is the one the
shipment-to-invoice join needs too.

Classifying every row takes two reads. The first finds, on the key, the order and
each row's place in its file alone, which row stands for the keys that occur
again. The second reads all columns and tells the other rows of these keys from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from costbridge import schemas
from costbridge.sources.buckets import write_bucketed
from costbridge.sources.tables import COMPACT, read_input

REASON = "quarantine_reason"
NULL_REQUIRED = "null required column"
FLAG_DOMAIN = "on_time_flag outside 0/1"
SUPERSEDED = "superseded duplicate"
SECOND_INVOICE = "second invoice for the shipment"
PLAN_CONFLICT = "conflicting plan key"
NULL_COLUMN = "null column"


@dataclass
class Loaded:
    """Outcome of a load: ``classified`` holds every raw row and its reason,
    null for the accepted row of each key; ``first_valid``, when given, is
    the accepted table built on its own (the same rows)."""

    classified: DataFrame
    columns: list[str]
    first_valid: DataFrame | None = None

    @property
    def accepted(self) -> DataFrame:
        if self.first_valid is not None:
            return self.first_valid
        return self.classified.where(F.col(REASON).isNull()).select(*self.columns)

    @property
    def quarantine(self) -> DataFrame:
        return self.classified.where(F.col(REASON).isNotNull()).select(*self.columns, REASON)

    def write(self, out_dir: str, name: str, mode: str = "overwrite") -> str:
        """Write the accepted table and the quarantine in one job.

        Rows land in ``{out_dir}/{name}/outcome=accepted`` and
        ``.../outcome=quarantined``; :func:`read_accepted` reads the first.
        """
        path = f"{out_dir.rstrip('/')}/{name}"
        outcome = F.when(F.col(REASON).isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
        (self.classified.select(*self.columns, REASON, outcome.alias("outcome"))
         .write.mode(mode).options(**COMPACT).partitionBy("outcome").parquet(path))
        return path

    def publish(self, out_dir: str, name: str) -> DataFrame:
        """Write both parts below the new folder ``out_dir``; the accepted table, read back."""
        path = self.write(out_dir, name, mode="errorifexists")
        return read_accepted(self.classified.sparkSession, path, self.accepted.schema)

    def publish_bucketed(self, out_dir: str, name: str) -> DataFrame:
        """Like :meth:`publish`, with the accepted table in buckets by shipment_id."""
        path = f"{out_dir.rstrip('/')}/{name}"
        self.quarantine.write.parquet(f"{path}/outcome=quarantined")
        return write_bucketed(self.accepted, f"{path}/outcome=accepted")


def read_accepted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The accepted rows of a table with ``schema`` written by :meth:`Loaded.write`."""
    rows = spark.read.schema(StructType([*schema.fields, StructField("outcome", StringType())]))
    return rows.parquet(path).where(F.col("outcome") == "accepted").select(*schema.names)


def all_present(cols: list[str]) -> Column:
    """Whether none of ``cols`` is null."""
    return F.expr(" AND ".join(f"{c} IS NOT NULL" for c in cols))


def accept_shipments(raw: DataFrame) -> Loaded:
    """Accepted shipments: one row per shipment_id.

    A row is valid when shipment_id to on_time_flag hold values and the flag
    is 0 or 1. Each id keeps its valid row with the earliest received_at: the
    first accepted version stands, as under a primary key, and a rejected
    first version does not block a later valid one. Text is kept as stored.
    """
    present = all_present(schemas.SHIPMENT_REQUIRED)
    domain = F.col("on_time_flag").isin(*schemas.ON_TIME_VALUES)
    invalid = (F.when(~present, F.lit(NULL_REQUIRED))
               .when(~domain, F.lit(FLAG_DOMAIN)))
    cols = [f.name for f in schemas.SHIPMENTS.fields]
    return keep_first(raw, invalid, "shipment_id", ["received_at"], cols, SUPERSEDED)


def accept_costs(raw: DataFrame) -> Loaded:
    """Accepted invoices: one row per shipment_id.

    A row is valid when shipment_id, the four amounts and the status hold
    values. Each id keeps the valid row with the earliest invoiced_at, then
    the smallest invoice_id. Invoices for unknown shipments are kept (the
    feed has no foreign key); amounts keep their stated cents.
    """
    invalid = F.when(~all_present(schemas.COST_REQUIRED), F.lit(NULL_REQUIRED))
    cols = [f.name for f in schemas.COSTS.fields]
    return keep_first(raw, invalid, "shipment_id", ["invoiced_at", "invoice_id"], cols, SECOND_INVOICE)


def accept_late_costs(raw: DataFrame) -> Loaded:
    """Accepted late invoices: per shipment_id the latest invoiced_at, then
    the largest invoice_id, among rows with no null in the required columns."""
    invalid = F.when(~all_present(schemas.COST_REQUIRED), F.lit(NULL_REQUIRED))
    cols = [f.name for f in schemas.COSTS.fields]
    return keep_first(raw, invalid, "shipment_id", ["invoiced_at", "invoice_id"], cols, SUPERSEDED, last=True)


def row_place(raw: DataFrame) -> Column:
    """What tells a row from its copies: its file and its number there.

    Rows that were not read straight from Parquet files are numbered as they come.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        raw.select(place)
    except AnalysisException:
        return F.monotonically_increasing_id()
    return place


def keep_first(raw: DataFrame, invalid: Column, key: str, order: list[str],
               cols: list[str], superseded: str, last: bool = False) -> Loaded:
    """Accept the first (or ``last``) valid row of each ``key`` by ``order``; quarantine
    invalid rows with their reason and every other valid row as ``superseded``.

    ``order`` must rank the rows of a key fully up to exact copies, so that
    which copy is accepted does not matter.
    """
    window = Window.partitionBy(key).orderBy(*[F.col(c).desc() if last else F.col(c) for c in order])
    first = (raw.where(invalid.isNull()).select(*cols).withColumn("_rank", F.row_number().over(window))
             .where(F.col("_rank") == 1).select(*cols))
    rank = F.struct(*order, "_place")  # formed where it is needed, so that rows carry their order once
    rows = raw.select(*cols, invalid.alias("_invalid"), row_place(raw).alias("_place"))  # before any row is left out
    again = (rows.where("_invalid IS NULL").groupBy(key)
             .agg((F.max if last else F.min)(rank).alias("_best"), F.count("*").alias("_rows"))
             .where("_rows > 1").select(key, "_best"))
    rows = rows.join(again, key, "left")
    reason = F.coalesce("_invalid", F.when(rank != F.col("_best"), F.lit(superseded)))
    return Loaded(rows.select(*cols, reason.alias(REASON)), cols, first)


def accept_plan(raw: DataFrame) -> Loaded:
    """Accepted plan: one row per (week_start, region, lane).

    A key is accepted when all its rows are the same row with no null; exact
    repeats count once. A key holding two different rows is a conflict and
    every row of it is quarantined, so no arbitrary revision wins.
    """
    key = schemas.PLAN_KEY
    values = ["planned_units", "planned_cost", "forecast_cost_per_unit"]
    by_key = Window.partitionBy(*key)
    complete = all_present(schemas.PLAN_REQUIRED)
    key_sql = ", ".join(key)
    same = " AND ".join(f"min({c}) OVER (PARTITION BY {key_sql}) <=> "
                        f"max({c}) OVER (PARTITION BY {key_sql})" for c in values)
    all_complete = (f"min(CAST({' AND '.join(f'{c} IS NOT NULL' for c in schemas.PLAN_REQUIRED)}"
                    f" AS INT)) OVER (PARTITION BY {key_sql}) = 1")
    key_ok = F.expr(f"({same}) AND ({all_complete})")
    first = F.row_number().over(by_key.orderBy(*values))
    reason = (F.when(~complete, F.lit(NULL_COLUMN))
              .when(~key_ok, F.lit(PLAN_CONFLICT))
              .when(first > 1, F.lit(SUPERSEDED)))
    cols = [f.name for f in schemas.PLAN.fields]
    return Loaded(raw.select(*cols, reason.alias(REASON)), cols)


def load_shipments(spark: SparkSession, folder: str, fmt: str = "parquet") -> Loaded:
    """Read the shipment feed under its schema and classify every row."""
    return accept_shipments(read_input(spark, folder, "shipments", fmt))


def load_actual_costs(spark: SparkSession, folder: str, fmt: str = "parquet") -> Loaded:
    """Read the invoice feed under its schema and classify every row."""
    return accept_costs(read_input(spark, folder, "actual_costs", fmt))


def load_weekly_plan(spark: SparkSession, folder: str, fmt: str = "parquet") -> Loaded:
    """Read the weekly plan under its schema and classify every row."""
    return accept_plan(read_input(spark, folder, "weekly_plan", fmt))


def load_late_costs(spark: SparkSession, folder: str, fmt: str = "parquet") -> Loaded:
    """Read late invoices under the invoice schema and classify every row."""
    return accept_late_costs(read_input(spark, folder, "late_costs", fmt))
