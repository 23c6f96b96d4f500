"""The data catalogue: what every column of the source tables holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATALOGUE_COLUMNS = ["table_name", "column_name", "position", "data_type", "total_rows", "nulls", "distinct_values",
                     "smallest", "largest", "top_value", "top_rows"]


def _rank(column: Column, data_type: str) -> Column:
    """A number that sorts as the column does; null for text, which sorts as it is."""
    if data_type == "string":
        return F.lit(None).cast("long")
    if data_type == "date":
        return F.unix_date(column).cast("long")
    if data_type == "timestamp_ntz":
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), column)
    return column.cast("long")


def describe_columns(table: DataFrame, name: str) -> DataFrame:
    """One catalogue row per column of ``table``, also if it has no rows.

    Takes text, whole numbers, dates and local timestamps. All columns are
    described in one pass: equal values of a column merge into one row with
    their count before anything is compared.
    """
    kinds = table.dtypes
    cells = table.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("position"), _rank(F.col(f"`{column}`"), kind).alias("rank"),
                 F.col(f"`{column}`").cast("string").alias("text"))
        for i, (column, kind) in enumerate(kinds, 1)])))
    values = cells.groupBy("position", "rank", "text").agg(F.count("*").alias("n"))
    known = F.col("text").isNotNull()
    value = F.when(known, F.struct("rank", "text"))
    top = F.when(known, F.struct((-F.col("n")).alias("fewer"), "rank", "text"))
    found = values.groupBy("position").agg(
        F.sum("n").alias("total_rows"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
        F.count("text").alias("distinct_values"), F.min(value)["text"].alias("smallest"),
        F.max(value)["text"].alias("largest"), F.min(top).alias("top"))
    columns = table.sparkSession.createDataFrame(
        [(name, column, i, kind) for i, (column, kind) in enumerate(kinds, 1)],
        "table_name string, column_name string, position int, data_type string")
    described = columns.join(found, "position", "left").withColumns(
        {"top_value": F.col("top.text"), "top_rows": -F.col("top.fewer")})
    return described.fillna(0, ["total_rows", "nulls", "distinct_values", "top_rows"]).select(*CATALOGUE_COLUMNS)


def write_catalogue(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the catalogue of all ``tables`` to a new Parquet table and return that table."""
    described = [describe_columns(table, name) for name, table in tables.items()]
    reduce(DataFrame.unionByName, described).coalesce(1).write.parquet(path)
    return described[0].sparkSession.read.parquet(path)
