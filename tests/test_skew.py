"""Hot keys give exact results (all rows here are made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.lookups import lookup_frequent_first
from ledgerloom.operators.versions import latest_versions
from ledgerloom.plans import purchasing
from ledgerloom.plans.actuals import build_actuals
from ledgerloom.schemas import LEDGER_LINES, PO_HEADERS, PO_LINES
from ledgerloom.sources.inputs import SourceSet


def _ledger(spark, rows):
    ts0 = dt.datetime(2024, 1, 1)
    data = [
        (lid, dt.date(2024, 1, 2), "Jan 2024", dt.date(2024, 1, 31), 1, "Sub", 1, 10, None,
         None, 6400, "Bill", None, po, None, "V", None, f"T{lid}", None, None, memo, None,
         "USD", Decimal(amount), None, None, None, None, ts0 + dt.timedelta(minutes=minute))
        for lid, minute, amount, po, memo in rows
    ]
    return spark.createDataFrame(data, LEDGER_LINES)


def test_a_hot_line_id_and_hot_copies_keep_exact_latest_versions(spark):
    rows = []
    # Line 1 holds a third of all rows: many copies of old versions and of its
    # two distinct latest versions.
    for i in range(600):
        rows.append((1, i % 50, "1.00", None, f"old {i % 50}"))
    for i in range(200):
        rows.append((1, 99, "2.00", None, "latest a"))
        rows.append((1, 99, "3.00", None, "latest b"))
    for lid in range(2, 1202):
        rows.append((lid, 5, "4.00", None, "only"))
        if lid % 3 == 0:
            rows.append((lid, 7, "5.00", None, "newer"))
    ledger = _ledger(spark, rows)
    got = {(r["line_id"], r["memo"]) for r in latest_versions(ledger).collect()}
    latest = {}
    for lid, minute, _amount, _po, memo in rows:
        latest[lid] = max(latest.get(lid, -1), minute)
    expected = {(lid, memo) for lid, minute, _a, _p, memo in rows if minute == latest[lid]}
    assert got == expected
    assert latest_versions(ledger).count() == len(expected)


def test_blanket_po_and_lines_without_po_join_exactly(spark, sf_dir):
    seeds = SourceSet(spark, sf_dir).seeds
    rows = [(lid, 1, "1.00", "BLANKET" if lid % 3 == 0 else None if lid % 3 == 1 else f"P{lid}",
             "m") for lid in range(1, 3001)]
    ledger = _ledger(spark, rows)
    headers = spark.createDataFrame(
        [("BLANKET", "PO-B", "open", dt.datetime(2024, 1, 1), None, None, None, "Blanket Owner",
          "b@x")] + [(f"P{lid}", f"PO-{lid}", "open", dt.datetime(2024, 1, 1), None, None, None,
                      f"Owner {lid}", None) for lid in range(2, 3001, 3)],
        PO_HEADERS)
    for small in (True, False):
        acts = build_actuals(ledger, seeds, headers, po_headers_small=small)
        contacts = {r["document_number"]: r["contact"] for r in acts.collect()}
        assert len(contacts) == 3000
        for lid in range(1, 3001):
            want = ("Blanket Owner" if lid % 3 == 0 else None if lid % 3 == 1
                    else f"Owner {lid}")
            assert contacts[f"T{lid}"] == want


def test_lines_of_a_blanket_po_are_spread_over_tasks(spark, sf_dir):
    seeds = SourceSet(spark, sf_dir).seeds
    rows = [(lid, 1, "1.00", "BLANKET" if lid % 2 else f"P{lid}", "m") for lid in range(4000)]
    # Two headers of the blanket PO repeat its lines, as in a plain join.
    headers = spark.createDataFrame(
        [(po, po, "open", dt.datetime(2024, 1, 1), None, None, None, owner, None)
         for po, owner in [("BLANKET", "A"), ("BLANKET", None), *((f"P{i}", f"O{i}") for i in range(0, 4000, 4))]],
        PO_HEADERS)
    ledger = _ledger(spark, rows)
    plain = build_actuals(ledger, seeds, headers, po_headers_small=True)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        acts = build_actuals(ledger, seeds, headers)
        assert acts.exceptAll(plain).isEmpty() and plain.exceptAll(acts).isEmpty()
        sizes = [r["count"] for r in acts.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == 6000 and max(sizes) < 1500


@pytest.mark.parametrize("frequent", [(), ("BLANKET",)])
def test_only_lines_of_other_pos_move_to_their_headers(spark, frequent):
    key = F.when(F.col("id") % 3 == 0, "BLANKET").when(F.col("id") % 3 == 1, F.concat(F.lit("P"), "id"))
    lines = spark.range(0, 3000, 1, 4).select("id", key.alias("po"), F.spark_partition_id().alias("part"))
    headers = spark.createDataFrame(
        [("BLANKET", "A"), ("BLANKET", "B"), (None, "nobody"), *((f"P{i}", f"O{i}") for i in range(1, 3000, 6))],
        "name string, owner string",
    )
    found = lookup_frequent_first(lines, headers, "po", "name", frequent)
    plain = lines.join(headers, F.col("po") == F.col("name"), "left")
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()
    stays = F.col("po").isNull() | F.col("po").isin(*frequent)
    assert found.filter(stays & (F.col("part") != F.spark_partition_id())).isEmpty()


def test_a_po_with_most_lines_gets_the_exact_description(spark, sf_dir):
    seeds = SourceSet(spark, sf_dir).seeds
    headers = spark.createDataFrame(
        [("1", "PO-1", "open", dt.datetime(2024, 1, 1), None, None, None, None, None),
         ("2", "PO-2", "open", dt.datetime(2024, 1, 1), None, None, None, None, None)],
        PO_HEADERS)
    d = Decimal
    lines = [(i, "PO-1", (5000 - i) % 997, "open", None if i % 7 == 0 else f"w{i % 13}",
              "USD", "1-100-10-6400", d(1), d(1), None, d(1), None, None) for i in range(5000)]
    lines.append((9999, "PO-2", 1, "open", "solo", "USD", "1-100-10-1500", d(1), d(1), None,
                  d(1), None, None))
    report = purchasing.po_line_report(spark.createDataFrame(lines, PO_LINES), headers, seeds)
    got = {r["po_number"]: r["po_description"] for r in
           report.select("po_number", "po_description").distinct().collect()}
    ordered = sorted((ln, desc) for _i, _po, ln, _s, desc, *_ in lines[:-1] if desc is not None)
    assert got["PO-1"] == "; ".join(desc for _ln, desc in ordered)[:128]
    assert got["PO-2"] == "solo"
    tags = {r["po_number"]: r["prepaid_tag"] for r in report.collect()}
    assert tags == {"PO-1": None, "PO-2": "Prepaids"}
