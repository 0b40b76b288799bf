"""Acceptance rules of the loaders on hand-made odd rows, and their quarantine."""

from __future__ import annotations

import datetime as dt

from costbridge.sources import accept
from costbridge.sources.accept import REASON, read_accepted
from tests.builders import UTC, cost, frames, plan, shipment

T0 = dt.datetime(2026, 1, 5, 12, tzinfo=UTC)


def test_first_valid_version_stands(spark):
    rows = [
        shipment("A", "L1->L2", 10, received=T0),
        shipment("A", "L1->L2", 10, received=T0),                          # exact re-send
        shipment("A", "L1->L2", 99, received=T0 + dt.timedelta(days=2)),   # later correction
        shipment("B", "L1->L2", 5, on_time=2, received=T0),                # flag outside 0/1
        shipment("B", "L1->L2", 6, received=T0 + dt.timedelta(days=1)),    # later valid version
        shipment("C", "L1->L2", 7, carrier=None),                          # null required column
        shipment("D", " l1->l2", 8),                                       # text kept as stored
    ]
    s, _, _ = frames(spark, rows, [], [])
    loaded = accept.accept_shipments(s)
    got = {r.shipment_id: r for r in loaded.accepted.collect()}
    assert set(got) == {"A", "B", "D"}
    assert got["A"].units == 10 and got["B"].units == 6 and got["D"].lane == " l1->l2"
    reasons = sorted((r.shipment_id, r[REASON]) for r in loaded.quarantine.collect())
    assert reasons == [("A", "superseded duplicate"), ("A", "superseded duplicate"),
                       ("B", "on_time_flag outside 0/1"), ("C", "null required column")]


def test_earliest_invoice_then_smallest_id(spark):
    rows = [
        cost("A", "10.00", invoiced=T0, invoice_id=7),
        cost("A", "11.00", invoiced=T0, invoice_id=3),
        cost("A", "12.00", invoiced=T0 - dt.timedelta(hours=1), invoice_id=9, status=None),
        cost("B", "5.00", invoiced=T0 + dt.timedelta(days=1), invoice_id=1),
        cost("B", "6.00", invoiced=T0, invoice_id=2),
        cost("X-orphan", "1.00"),
    ]
    _, c, _ = frames(spark, [], rows, [])
    got = {r.shipment_id: r for r in accept.accept_costs(c).accepted.collect()}
    assert {k: (str(v.total_cost), v.invoice_id) for k, v in got.items()} == {
        "A": ("11.00", 3), "B": ("6.00", 2), "X-orphan": ("1.00", 1)}


def test_conflicting_plan_key_loads_nothing(spark):
    rows = [plan("L1", 100, "200.00"), plan("L1", 100, "200.00"),        # exact repeat
            plan("L2", 100, "200.00"), plan("L2", 100, "210.00"),        # conflict
            plan("L3", 0, "0.00")]
    _, _, p = frames(spark, [], [], rows)
    loaded = accept.accept_plan(p)
    assert sorted(r.lane for r in loaded.accepted.collect()) == ["L1", "L3"]
    assert sorted((r.lane, r[REASON]) for r in loaded.quarantine.collect()) == [
        ("L1", "superseded duplicate"), ("L2", "conflicting plan key"),
        ("L2", "conflicting plan key")]


def test_write_then_read_accepted(spark, tmp_path):
    s, _, _ = frames(spark, [shipment("A", "L1->L2", 1), shipment("B", "L1->L2", 2, carrier=None)],
                     [], [])
    loaded = accept.accept_shipments(s)
    path = loaded.write(str(tmp_path), "shipments")
    back = read_accepted(spark, path, loaded.accepted.schema)
    assert [r.shipment_id for r in back.collect()] == ["A"]
    assert spark.read.parquet(path).where("outcome = 'quarantined'").count() == 1


def test_empty_inputs_keep_schemas(spark):
    from costbridge.plans.review import Review
    s, c, p = frames(spark, [], [], [])
    review = Review.from_loads(accept.accept_shipments(s), accept.accept_costs(c),
                               accept.accept_plan(p))
    for df in (review.detail, review.actuals, review.plan_actual, review.weekly, review.bridge,
               review.top_drivers):
        assert df.count() == 0
    assert len(review.weekly.columns) == 15 and len(review.top_drivers.columns) == 13


def test_hot_key_is_classified_row_for_row(spark):
    # One shipment re-sent many times with a few corrected versions, beside ordinary ones.
    hot = [shipment("H", "L1->L2", 10, received=T0) for _ in range(300)]
    hot += [shipment("H", "L1->L2", 11 + i, received=T0 + dt.timedelta(hours=i + 1))
            for i in range(5)]
    hot += [shipment("H", "L1->L2", 12, on_time=None, received=T0 - dt.timedelta(hours=1))]
    rows = hot + [shipment(f"S{i}", "L1->L2", i) for i in range(20)]
    s, _, _ = frames(spark, rows, [], [])
    loaded = accept.accept_shipments(s)
    accepted = loaded.accepted.collect()
    assert len(accepted) == 21
    assert [r.units for r in accepted if r.shipment_id == "H"] == [10]
    counts = {(r.shipment_id, r[REASON]): r["n"] for r in
              loaded.quarantine.groupBy("shipment_id", REASON).count()
              .withColumnRenamed("count", "n").collect()}
    assert counts == {("H", "superseded duplicate"): 304, ("H", "null required column"): 1}


def test_every_raw_row_classified_once(spark, odd_dir):
    loads = {"shipments": accept.load_shipments, "actual_costs": accept.load_actual_costs,
             "late_costs": accept.load_late_costs}
    for table, load in loads.items():
        loaded = load(spark, odd_dir)
        assert loaded.classified.count() == spark.read.parquet(f"{odd_dir}/{table}.parquet").count()
        from_classified = loaded.classified.where(f"{REASON} IS NULL").drop(REASON)
        assert from_classified.exceptAll(loaded.accepted).count() == 0
        assert loaded.accepted.exceptAll(from_classified).count() == 0


def test_generic_key_and_domain_checks(spark):
    from costbridge.operators.quality import check_domain, check_unique_key
    rows = [shipment("A", "L1->L2", 1, received=T0), shipment("A", "L1->L2", 1, received=T0),
            shipment("A", "L1->L2", 2, received=T0 + dt.timedelta(days=1)),
            shipment("B", "L1->L2", 3, on_time=7), shipment("C", "L1->L2", 4, on_time=None)]
    s, _, _ = frames(spark, rows, [], [])
    dups = {r.shipment_id: (r.row_count, r.distinct_rows)
            for r in check_unique_key(s, ["shipment_id"]).collect()}
    assert dups == {"A": (3, 2)}
    assert [r.shipment_id for r in check_domain(s, "on_time_flag", [0, 1]).collect()] == ["B"]


def test_rows_beside_rejected_ones_are_told_apart(spark):
    """Repeated rows follow rejected ones, so numbers given to the valid rows alone would not fit."""
    rows = [shipment("R", "L1->L2", 1, on_time=None, received=T0)] * 3 + [
        shipment("A", "L1->L2", 10, received=T0)] * 3 + [shipment("A", "L1->L2", 11, received=T0 + dt.timedelta(1))]
    frame = frames(spark, rows, [], [])[0].coalesce(1)
    loaded = accept.accept_shipments(frame)
    assert [(r.shipment_id, r.units) for r in loaded.classified.where(f"{REASON} IS NULL").collect()] == [("A", 10)]
    assert loaded.quarantine.count() == 6
