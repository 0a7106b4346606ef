"""The close's tables under their names, with bounded text."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.plans import close, publishing
from ledgerloom.sources.store import TableStore


def test_published_tables_are_cut_counted_and_replaced(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    # Text made up for the test, with characters of several bytes.
    rows = [("€€€€", "a" * 300, 1.0), ("USD", None, 2.0), ("EURO", "b", None), ("EURO", "b", None)]
    table = spark.createDataFrame(rows, "currency string, memo string, amount double")
    for name in (close.ACTUALS, close.FORECAST_MASTER, close.UNIFIED):
        store.write(name, table)
    store.write(close.SUMMARY, spark.createDataFrame([], "fs string, amount double"))
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in publishing.publish_close_tables(store).collect()}
    assert report == {
        **{(name, "currency"): (3, 4, 3, 4) for name in ("actuals", "forecasts", "unified")},
        ("summary", "fs"): (13, 0, 0, None),
    }
    found = spark.sql("SELECT currency, memo, amount FROM actuals")
    assert sorted(r.currency for r in found.collect()) == ["EUR", "EUR", "USD", "€€€"]
    assert found.agg(F.max(F.length("memo"))).first()[0] == 300
    assert store.read(close.ACTUALS).exceptAll(table).isEmpty()

    store.write(close.ACTUALS, table.limit(1))
    publishing.publish_close_tables(store)
    assert spark.table("actuals").count() == 1 and spark.table("summary").count() == 0
