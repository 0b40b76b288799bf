"""Streams read in several batches, stopped and resumed, end equal to the
batch loaders and reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from costbridge import schemas
from costbridge.plans import jobs
from costbridge.sources import accept
from costbridge.sources.tables import read_input
from costbridge.streaming import ingest
from tests.builders import UTC, cost, shipment
from tests.compare import diff, rows_of_spark


def _deliveries(spark, odd_dir, table, order, parts, root):
    """The table cut into ``parts`` files in order of arrival, last one first."""
    df = read_input(spark, odd_dir, table).withColumn(
        "_part", F.ntile(parts).over(Window.orderBy(order, "shipment_id")))
    for part in range(parts, 0, -1):
        path = str(root / f"{table}-part-{part}")
        df.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        yield path


def _deliver(path, feed):
    feed.mkdir(exist_ok=True)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.link(os.path.join(path, name), feed / f"{os.path.basename(path)}-{name}")


def test_ingest_resumes_and_keeps_every_row(spark, odd_dir, tmp_path):
    feed, folder = tmp_path / "feed", str(tmp_path / "ingest")
    for i, path in enumerate(_deliveries(spark, odd_dir, "shipments", "received_at", 4, tmp_path)):
        _deliver(path, feed)
        if i in (1, 3):  # stops after the second and the last delivery
            got = ingest.catch_up(spark, {"shipments": str(feed)}, folder, 1)["shipments"]
    want = accept.load_shipments(spark, odd_dir)
    assert diff(rows_of_spark(got.accepted)[1], rows_of_spark(want.accepted)[1]) == []
    raw = read_input(spark, odd_dir, "shipments").count()
    assert got.accepted.count() + got.quarantine.count() == raw
    # Nothing new has arrived, so nothing is read again.
    assert ingest.catch_up(spark, {"shipments": str(feed)}, folder)["shipments"].classified.count() == raw


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(path))


def test_week_becomes_ready_when_its_late_invoice_arrives(spark, tmp_path):
    feeds, folder = tmp_path / "feeds", str(tmp_path / "progress")
    ships, costs = feeds / "shipments.parquet", feeds / "actual_costs.parquet"
    day = dt.datetime(2026, 1, 20, tzinfo=UTC)
    # The invoice of A comes before its shipment, that of B after it, in a later run.
    _write(spark, [shipment("B", "L1->L2", 20)], schemas.SHIPMENTS, ships)
    _write(spark, [cost("A", "30.00", invoiced=day)], schemas.COSTS, costs)
    first = jobs.stream_publish_readiness(spark, str(feeds), folder).collect()
    assert [(r.shipment_count, r.missing_cost_shipments, r.publish_ready) for r in first] == [(1, 1, False)]
    _write(spark, [shipment("A", "L1->L2", 10)], schemas.SHIPMENTS, ships)
    _write(spark, [cost("B", "41.00", invoiced=day), cost("B", "1.00", invoiced=day + dt.timedelta(1))],
           schemas.COSTS, costs)
    second = jobs.stream_publish_readiness(spark, str(feeds), folder).collect()
    assert [(r.shipment_count, r.missing_cost_shipments, r.publish_ready) for r in second] == [(2, 0, True)]
    lane = jobs.stream_lane_week_actuals(spark, str(feeds), folder).first()
    assert (lane.actual_units, lane.costed_units, str(lane.actual_cost)) == (30, 30, "71.00")


def test_stream_jobs_equal_their_batch_jobs(spark, odd_dir):
    for stream, batch in [("stream_cost_ingest", "load_actual_costs"),
                          ("stream_late_cost_upsert", "upsert_late_costs"),
                          ("stream_lane_week_actuals", "lane_week_actuals"),
                          ("stream_publish_readiness", "publish_readiness")]:
        got, want = getattr(jobs, stream)(spark, odd_dir), getattr(jobs, batch)(spark, odd_dir)
        assert got.columns == want.columns
        assert diff(rows_of_spark(got)[1], rows_of_spark(want)[1]) == [], stream


def test_new_shipments_are_written_where_they_lie(spark, tmp_path):
    """No shuffle gathers the rows of a first load, so every task leaves files of its own."""
    rows = spark.createDataFrame([shipment(f"S{i}", "L1->L2", 10) for i in range(400)], schemas.SHIPMENTS)
    new = ingest.ranked(rows, "shipments").repartition(3)
    table = ingest.table(spark, "shipments", str(tmp_path))
    table.create(new.limit(0))
    table.take_in(new, new.limit(0))
    assert {len(files) for files in _files(tmp_path / "shipments/accepted").values()} == {3}
    assert table.rows().count() == 400


def test_stream_tables_are_compact(spark, small_dir, tmp_path):
    jobs.stream_publish_readiness(spark, small_dir, str(tmp_path / "progress"))
    names = [f.name for f in (tmp_path / "progress").rglob("*.parquet")]
    assert names and all(".zstd." in name for name in names)


def _files(folder) -> dict[str, set[str]]:
    """The data files of each part of a table."""
    return {part.name: {f.name for f in part.glob("*.parquet")} for part in folder.glob("*=*")}


def test_a_batch_rewrites_only_what_it_touches_and_may_be_tried_again(spark, tmp_path):
    feeds, folder = tmp_path / "feeds", tmp_path / "progress"
    ships, costs = feeds / "shipments.parquet", feeds / "actual_costs.parquet"
    day, next_week = dt.datetime(2026, 1, 20, tzinfo=UTC), dt.date(2026, 1, 12)
    _write(spark, [shipment(f"S{i}", "L1->L2", 10, received=day) for i in range(40)]
           + [shipment("T", "L1->L2", 5, week=next_week, received=day)], schemas.SHIPMENTS, ships)
    _write(spark, [cost(f"S{i}", "20.00") for i in range(40)], schemas.COSTS, costs)
    jobs.stream_lane_week_actuals(spark, str(feeds), str(folder))
    parts, weeks = _files(folder / "shipments/accepted"), _files(folder / "lane_weeks")
    # An earlier record of S7 turns up late: it moves the shipment to another lane.
    _write(spark, [shipment("S7", "L1->L3", 12, received=day - dt.timedelta(1))], schemas.SHIPMENTS, ships)

    def figures() -> dict:
        rows = jobs.stream_lane_week_actuals(spark, str(feeds), str(folder)).collect()
        return {(r.week_start.day, r.lane): (r.shipment_count, r.actual_units, str(r.actual_cost)) for r in rows}

    want = {(5, "L1->L2"): (39, 390, "780.00"), (5, "L1->L3"): (1, 12, "20.00"), (12, "L1->L2"): (1, 5, "0.00")}
    assert figures() == want
    after = _files(folder / "shipments/accepted")
    assert sum(after[p] != files for p, files in parts.items()) == 1 and len(parts) > 8
    assert {w for w, files in _files(folder / "lane_weeks").items() if files != weeks[w]} == {"week_start=2026-01-05"}
    # The job forgets that it ended its last batch, as if it had been stopped before saying so.
    progress = next(folder.glob("progress-*")) / "commits"
    for name in ("1", ".1.crc"):
        (progress / name).unlink(missing_ok=True)
    assert figures() == want
    received = ingest.ingested(spark, "shipments", str(folder))
    assert (received.accepted.count(), received.quarantine.count()) == (41, 1)
