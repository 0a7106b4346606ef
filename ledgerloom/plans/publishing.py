"""A finished close as named tables for SQL users and dashboards.

Each table is written once more with its text columns cut to their declared widths and
put behind a view of that name. What was too long is counted while the rows are written,
so the report needs no second scan. The close's own tables keep whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.plans import close
from ledgerloom.sources.store import VERSION, TableStore

PUBLISHED = {
    "actuals": close.ACTUALS,
    "forecasts": close.FORECAST_MASTER,
    "unified": close.UNIFIED,
    "summary": close.SUMMARY,
}
# How many characters dashboards allow for a text column.
WIDTHS = {
    3: ("currency",),
    4: ("parent_id", "po_line_number"),
    10: ("fsli",),
    13: ("fs",),
    27: ("bucket1", "bucket2"),
    128: (
        "department_child_1", "department_child_2", "department_child_3", "department_child_4",
        "division", "class_name", "account_id", "expense_type", "account_type", "sub_category",
        "ops_category", "ops_sub_category", "workplace_category", "scenario", "team", "contact",
        "contact_email", "project",
    ),
    256: ("subsidiary", "project_group", "project_category", "item"),
}
WIDTH_OF = {column: width for width, columns in WIDTHS.items() for column in columns}
REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("width", T.IntegerType()), T.StructField("rows", T.LongType()),
    T.StructField("overlong", T.LongType()), T.StructField("longest", T.IntegerType()),
])


def with_widths(table: DataFrame) -> DataFrame:
    """``table`` with the declared width of each bounded text column in its metadata."""
    for column in table.columns:
        if column in WIDTH_OF:
            table = table.withMetadata(column, {"width": WIDTH_OF[column]})
    return table


def _publish(table: DataFrame, store: TableStore, name: str) -> list[tuple]:
    """Write and register one table; returns a report row per bounded column."""
    widths = {f.name: f.metadata["width"] for f in table.schema if "width" in f.metadata}
    seen = Observation()
    measures = [F.count(F.lit(1)).alias("rows")]
    for column, width in widths.items():
        length = F.char_length(column)
        measures += [F.count_if(length > width).alias(f"{column}_overlong"), F.max(length).alias(f"{column}_longest")]
    cut = table.observe(seen, *measures).select(
        *[F.left(c, F.lit(widths[c])).alias(c) if c in widths else F.col(c) for c in table.columns]
    )
    stored = f"published_{name}"
    version = store.write(stored, cut)["version"]
    folder = f"{store.table_dir(stored)}/{VERSION}={version}"
    store.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}`")
    found = seen.get
    return [
        (name, column, width, found["rows"], found[f"{column}_overlong"], found[f"{column}_longest"])
        for column, width in widths.items()
    ]


def publish_close_tables(store: TableStore) -> DataFrame:
    """Publish the tables of the close in ``store`` as ``actuals``, ``forecasts``,
    ``unified`` and ``summary``, replacing those published before. Returns, per table and
    bounded column, the width, the table's rows, the values that were longer and the
    greatest length before cutting."""
    report = []
    for name, table in PUBLISHED.items():
        report += _publish(with_widths(store.read(table)), store, name)
    return store.spark.createDataFrame(report, REPORT)
