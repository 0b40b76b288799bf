"""Structured Streaming ingestion of the feeds, with the batch loaders' rules.

Each batch of a stream is judged by the loaders of ``costbridge.sources.accept``
and brought into tables that hold one accepted row per shipment. Rows that are
rejected, lose to another or give way to a better one go to the quarantine,
so accepted and quarantined rows add up to the rows received.

Where shipments and invoices stream in together, the sums of each lane and week
follow: for the shipments that a batch touches, their old share is taken back and
their new share added. Neither old shipments nor other weeks are read for that.

The tables equal the batch loaders' for any batch sizes and any order of
arrival. The progress of a stream and its tables lie in one folder; a stopped or
failed job goes on from there. A batch that is tried again finds what the failed
attempt did and does the rest. Nothing is kept in executor memory between
batches, so an invoice may come months after its shipment.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from costbridge.operators import reports
from costbridge.schemas import LANE_WEEK
from costbridge.session import new_run_dir
from costbridge.sources.accept import (REASON, SECOND_INVOICE, SUPERSEDED, Loaded, accept_costs,
                                       accept_late_costs, accept_shipments)
from costbridge.sources.tables import COMPACT, TABLE_SCHEMAS
from costbridge.streaming.keyed import KEY, RANK, RANK_TYPE, KeyedTable, complete, replace_parts


@dataclass(frozen=True)
class Feed:
    """How rows of a feed are accepted, and the SQL of their rank among a shipment's rows."""

    accept: Callable[[DataFrame], Loaded]
    time: str
    number: str
    second: str


FEEDS = {
    "shipments": Feed(accept_shipments, "unix_micros(received_at)", "0", SUPERSEDED),
    "actual_costs": Feed(accept_costs, "unix_micros(invoiced_at)", "invoice_id", SECOND_INVOICE),
    # Later invoices come first here, and before those of the cost table they are merged into.
    "late_costs": Feed(accept_late_costs, "-unix_micros(invoiced_at)", "-invoice_id", SUPERSEDED),
}
EARLIER_COST = 1
SUMS = ["shipment_count", "actual_units", "costed_units", "_cost", "on_time_shipments", "_transit_days",
        "_transit_rows", "missing_cost_shipments"]


def feed_path(folder: str, name: str) -> str:
    """A stream source path that matches exactly the table file ``name`` in
    ``folder`` (a one-alternative glob); production feeds pass their folder."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def ranked(rows: DataFrame, feed: str, origin: int = 0) -> DataFrame:
    """Rows of ``feed`` with their rank; a lesser ``origin`` wins over any time."""
    rule = FEEDS[feed]
    return rows.withColumn(RANK, F.struct(F.lit(origin).alias("origin"), F.expr(rule.time).alias("time"),
                                          F.expr(rule.number).cast("bigint").alias("number")).cast(RANK_TYPE))


def table(spark: SparkSession, feed: str, folder: str) -> KeyedTable:
    """The accepted rows of ``feed`` in ``folder``."""
    return KeyedTable(spark, f"{folder}/{feed}/accepted", TABLE_SCHEMAS[feed])


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, purpose)
    df.write.options(**COMPACT).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _once(rows: DataFrame, path: str) -> None:
    """Write ``rows`` unless a former attempt at the batch has."""
    if not complete(rows.sparkSession, path):
        rows.write.mode("overwrite").options(**COMPACT).parquet(path)


def _decide(spark: SparkSession, feed: str, folder: str, batch: int, raw: DataFrame) -> DataFrame:
    """(shipment_id, row, old) of the shipments whose accepted row a batch brings or betters."""
    columns = TABLE_SCHEMAS[feed].names
    judged = _saved(FEEDS[feed].accept(_saved(raw, "stream-batches")).classified, "stream-rows")
    best = ranked(judged.where(F.col(REASON).isNull()).drop(REASON), feed)
    # What the table holds of these shipments is kept, as the table is about to change.
    old = _saved(table(spark, feed, folder).of(best.select(KEY)).select(KEY, F.struct(*columns, RANK).alias("old")),
                 "stream-rows")
    pairs = best.select(KEY, F.struct(*columns, RANK).alias("row")).join(old, KEY, "left")
    wins = F.col("old").isNull() | (F.col("row.rank") < F.col("old.rank"))
    beaten = pairs.where("old IS NOT NULL").select(F.when(wins, F.col("old")).otherwise(F.col("row")).alias("r"))
    beaten = beaten.select("r.*").drop(RANK).withColumn(REASON, F.lit(FEEDS[feed].second))
    _once(judged.where(F.col(REASON).isNotNull()).unionByName(beaten), f"{folder}/{feed}/quarantine/batch={batch}")
    return pairs.where(wins)


def _update_sums(spark: SparkSession, folder: str, batch: int, changed: dict[str, DataFrame]) -> None:
    """Bring the lane-week sums up to date with the shipments and invoices that ``changed``.

    Every sum carries the number of the last batch in it, so none counts a batch twice.
    """
    keys = reduce(DataFrame.unionByName, [rows.select(KEY) for rows in changed.values()]).distinct()
    before = {feed: table(spark, feed, folder).of(keys).drop(RANK) for feed in changed}
    after = {feed: old.join(changed[feed], KEY, "left_anti").unionByName(changed[feed].select("row.*").drop(RANK))
             for feed, old in before.items()}

    def share(rows: dict[str, DataFrame], sign: int) -> DataFrame:
        sums = reports.lane_week_sums(reports.shipment_cost_detail(rows["shipments"], rows["actual_costs"]))
        return sums.select(*LANE_WEEK, *[(F.coalesce(c, F.lit(0)) * sign).alias(c) for c in SUMS])

    change = _saved(share(after, 1).unionByName(share(before, -1)).groupBy(*LANE_WEEK).agg(
        *[F.sum(c).alias(c) for c in SUMS]), "stream-sums")
    path = f"{folder}/lane_weeks"
    weeks = [r[0] for r in change.select("week_start").distinct().collect()]
    if not weeks:
        return
    old = lane_week_sums(spark, folder, with_batch=True).where(F.col("week_start").isin(weeks))
    fresh = change.join(old.where(F.col("batch") == batch), LANE_WEEK, "left_anti").withColumn("batch", F.lit(batch))
    total = old.unionByName(fresh).groupBy(*LANE_WEEK).agg(
        *[F.sum(c).cast(dict(old.dtypes)[c]).alias(c) for c in SUMS], F.max("batch").alias("batch"))
    replace_parts(total, path, "week_start")


def lane_week_sums(spark: SparkSession, folder: str, with_batch: bool = False) -> DataFrame:
    """The current sums of each lane and week, as ``reports.lane_week_sums`` gives them."""
    kinds = {"_cost": "decimal(28,2)"}
    schema = ", ".join(["region string", "lane string", *[f"{c} {kinds.get(c, 'bigint')}" for c in SUMS],
                        "batch bigint", "week_start date"])
    path = f"{folder}/lane_weeks"
    if not complete(spark, path):
        spark.createDataFrame([], schema).write.mode("overwrite").partitionBy("week_start").parquet(path)
    rows = spark.read.schema(schema).parquet(path)
    return rows if with_batch else rows.where("shipment_count > 0").select(*LANE_WEEK, *SUMS)


def start_ingest(spark: SparkSession, sources: dict[str, str], folder: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 costs: DataFrame | None = None) -> StreamingQuery:
    """Start taking the files under ``sources`` (by feed) into the tables in ``folder``.

    With ``available_now`` the query takes in what has arrived and stops;
    otherwise it keeps running. Either way a restart with the same ``folder``
    continues from the progress saved there. Feeds of one query share their
    batches. ``costs`` are the accepted invoices that late ones are merged into.
    """
    schemas = {feed: TABLE_SCHEMAS[feed] for feed in sources}
    for feed, schema in schemas.items():
        start = spark.createDataFrame([], schema) if feed != "late_costs" or costs is None else costs
        table(spark, feed, folder).create(ranked(start, feed, EARLIER_COST))

    def arrivals(feed: str) -> DataFrame:
        reader = spark.readStream.schema(schemas[feed])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(sources[feed]).select(*[
            (F.struct(*schema.names) if name == feed else F.lit(None).cast(schema)).alias(name)
            for name, schema in schemas.items()])

    def take_in(rows: DataFrame, batch: int) -> None:
        session = rows.sparkSession
        changed = {feed: _decide(session, feed, folder, batch, rows.where(F.col(feed).isNotNull()).select(f"{feed}.*"))
                   for feed in schemas}
        if {"shipments", "actual_costs"} <= set(changed):
            _update_sums(session, folder, batch, changed)
        for feed, won in changed.items():
            table(session, feed, folder).take_in(won.where("old IS NULL").select("row.*"),
                                                 won.where("old IS NOT NULL").select("row.*"))

    writer = (reduce(DataFrame.unionByName, map(arrivals, sources)).writeStream.foreachBatch(take_in)
              .option("checkpointLocation", f"{folder}/progress-{'-'.join(sorted(sources))}"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def ingested(spark: SparkSession, feed: str, folder: str) -> Loaded:
    """All rows of ``feed`` received in ``folder`` so far, accepted or quarantined."""
    accepted, columns = table(spark, feed, folder).rows(), TABLE_SCHEMAS[feed].names
    path, schema = f"{folder}/{feed}/quarantine", StructType([*TABLE_SCHEMAS[feed].fields, StructField(REASON, StringType())])
    quarantine = (spark.read.schema(schema).parquet(path) if complete(spark, f"{path}/batch=0")
                  else spark.createDataFrame([], schema))
    return Loaded(accepted.withColumn(REASON, F.lit(None).cast("string")).unionByName(quarantine.select(*columns, REASON)),
                  columns, accepted)


def catch_up(spark: SparkSession, sources: dict[str, str], folder: str,
             max_files_per_trigger: int | None = None, costs: DataFrame | None = None) -> dict[str, Loaded]:
    """Take in what has arrived at the ``sources`` of several feeds and
    return each feed's rows received so far."""
    start_ingest(spark, sources, folder, max_files_per_trigger, costs=costs).awaitTermination()
    return {feed: ingested(spark, feed, folder) for feed in sources}
