"""Distinct values of source columns, used for dashboard filters and pivots."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from watchmart import folders
from watchmart.operators.summaries import column_values
from watchmart.operators.unions import union_by_name
from watchmart.sources.tables import table_location
from watchmart.workspace import run_in_parallel


class ValueList(NamedTuple):
    """A source table and column to list values for, with a row filter and the options for `column_values`."""

    table: str
    column: str
    where: str = "true"
    order_by: str = "-n_records"
    limit: int | None = None
    default: Sequence[str] | None = ("(none)",)


DASHBOARD_LISTS = (
    ValueList("log_search", "keyword", where="action = 'search'"),
    ValueList("log_search", "platform"),
    ValueList("views_june", "contentname"),
    ValueList("views_july", "contentname"),
)


def list_column_values(
    spark: SparkSession, data_dir: str, lists: Sequence[ValueList] = DASHBOARD_LISTS
) -> DataFrame:
    """List the distinct values of each given column, most frequent first by default.

    Falls back to the configured default values if a table does not exist yet.
    """

    def load_values(spec: ValueList) -> DataFrame:
        location = table_location(data_dir, spec.table)
        df = (
            spark.read.parquet(location).filter(spec.where)
            if folders.exists(spark, location)
            else None
        )
        values_df = column_values(
            spark, df, spec.column, spec.order_by, spec.limit, spec.default
        )
        return values_df.select(
            lit(spec.table).alias("source_table"),
            lit(spec.column).alias("column_name"),
            "*",
        )

    return union_by_name(run_in_parallel(spark, load_values, lists))
