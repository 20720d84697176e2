"""Maintain the content mart incrementally by applying signed deltas to a running balance per contract.

A balance stores the record count, the count of records with a duration and the total seconds per content type, plus
a map of daily record counts. All of these support retractions, and their size does not grow with the record count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    map_values,
    max_by,
    size,
    struct,
    when,
)

from watchmart.models.content import DURATION_COLUMNS, UNKNOWN_TYPE, with_preferences
from watchmart.models.tallies import CONTENT_BY_DAY

_SUM_COLUMNS = {
    f"{column}_{measure}": (label, measure)
    for label, column in DURATION_COLUMNS.items()
    for measure in ("records", "timed_records", "seconds")
}


def compute_balance_deltas(changes: DataFrame, run_id: int) -> DataFrame:
    """Aggregate a run's signed record changes into one balance delta per contract."""
    measures = CONTENT_BY_DAY.amounts(changes).filter(
        col("content_type") != UNKNOWN_TYPE
    )
    sum_exprs = [
        f"sum(if(content_type = '{label}', {measure}, 0)) AS {name}"
        for name, (label, measure) in _SUM_COLUMNS.items()
    ]
    daily_totals = measures.groupBy("contract", "log_date").agg(
        F.sum("records").alias("records"), *map(expr, sum_exprs)
    )
    day_entries = collect_list(
        when(col("log_date").isNotNull(), struct("log_date", "records"))
    )
    deltas = daily_totals.groupBy("contract").agg(
        map_from_entries(day_entries).alias("days"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    return deltas.withColumn("run", lit(run_id).cast("long"))


def latest_balances(balances: DataFrame) -> DataFrame:
    return (
        balances.groupBy("contract")
        .agg(max_by(struct("*"), "run").alias("latest"))
        .select("latest.*")
    )


def add_balances(balances: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the updated balances of the contracts in `deltas`."""
    joined = deltas.selectExpr("contract", "struct(*) AS new").join(
        balances.selectExpr("contract", "struct(*) AS old"), "contract", "left"
    )
    return joined.selectExpr(
        "contract",
        "map_zip_with(nvl(old.days, map()), nvl(new.days, map()), (day, a, b) -> nvl(a, 0) + nvl(b, 0)) AS days",
        *(
            f"nvl(old.{name}, 0) + nvl(new.{name}, 0) AS {name}"
            for name in _SUM_COLUMNS
        ),
        "new.run",
    )


def content_stats_of(balances: DataFrame) -> DataFrame:
    """Derive `content_stats`. A type's duration is null if all of a contract's records are of that type and untimed."""
    record_counts = {
        column: col(f"{column}_records") for column in DURATION_COLUMNS.values()
    }
    total_count = sum(record_counts.values())
    durations = [
        when(
            (type_count < total_count) | (col(f"{column}_timed_records") > 0),
            col(f"{column}_seconds"),
        ).alias(column)
        for column, type_count in record_counts.items()
    ]
    active_days = (
        size(array_remove(map_values("days"), 0)).cast("long").alias("active_days")
    )
    return with_preferences(
        balances.filter(total_count > 0).select("contract", active_days, *durations)
    )
