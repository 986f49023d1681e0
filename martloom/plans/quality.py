"""Data quality metrics. All checks on a table run in a single aggregation, so it is scanned only once."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
)

from martloom.functions.clock import clock_hours_until, window_start
from martloom.functions.measures import estimate_distinct, safe_divide
from martloom.functions.text import sql_list
from martloom.operators.screening import filter_rejected_rows

MAX_NULL_RATIO = 0.01
MAX_DUPLICATE_RATIO = 0.001
MAX_COUNT_DIFFERENCE = 0.05
HOURS_IF_NEVER_LOADED = 999
HISTORY_DAYS = 7


@dataclass(frozen=True)
class Check:
    """A named aggregate metric, flagged as abnormal above its threshold, or below it if `is_minimum` is set."""

    metric_name: str
    measure: Column
    threshold: float
    is_minimum: bool = False

    def result(self) -> Column:
        """Return the check result as a struct of the monitor table's metric columns."""
        value = self.measure.cast("double")
        return struct(
            lit(self.metric_name).alias("metric_name"),
            value.alias("metric_value"),
            lit(float(self.threshold)).alias("threshold"),
            _abnormal_flag(
                value < self.threshold if self.is_minimum else value > self.threshold
            ),
        )


def _abnormal_flag(condition: Column) -> Column:
    return condition.cast("int").alias("is_abnormal")


def _hours_since(latest_time: Column, checked_at: datetime) -> Column:
    return coalesce(
        clock_hours_until(latest_time, checked_at), lit(HOURS_IF_NEVER_LOADED)
    )


def volume_check(min_rows: int) -> Check:
    """Build a check that the table has at least `min_rows` rows."""
    return Check("row_count", count("*"), min_rows, is_minimum=True)


def null_check(column: str, max_ratio: float = MAX_NULL_RATIO) -> Check:
    """Build a check that the column's null ratio is at most `max_ratio`."""
    return Check(
        f"null_ratio_{column}",
        safe_divide(count_if(isnull(column)), count("*")),
        max_ratio,
    )


def duplicate_check(*keys: str, max_ratio: float = MAX_DUPLICATE_RATIO) -> Check:
    """Build a check that the duplicate key ratio is at most `max_ratio`."""
    duplicate_count = count("*") - count_distinct(struct(*keys))
    return Check("duplicate_ratio", safe_divide(duplicate_count, count("*")), max_ratio)


def freshness_check(column: str, max_hours: int, checked_at: datetime) -> Check:
    """Build a check that the latest row is at most `max_hours` hours old."""
    return Check(
        "hours_since_last_update", _hours_since(F.max(column), checked_at), max_hours
    )


def run_checks(
    df: DataFrame, checks: Iterable[Check], *group_columns: Column
) -> DataFrame:
    """Return one metric row per check, for the whole table or for each group."""
    metrics = df.groupBy(*group_columns).agg(
        array(*(check.result() for check in checks)).alias("results")
    )
    return metrics.select(*metrics.columns[:-1], inline("results"))


def daily_null_metrics(df: DataFrame, time_column: str) -> DataFrame:
    """Run a null check on every column for each day in `time_column`, using that day as the check date."""
    check_date = col(time_column).cast("date").alias("check_date")
    return run_checks(
        df.filter(isnotnull(time_column)), map(null_check, df.columns), check_date
    )


def summarize_recent_alerts(
    monitor: DataFrame, today: date, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return the count and mean value of abnormal results per table and metric over the last `days` days."""
    # Cast to decimal first so that floating-point noise cannot change how a halfway value is rounded.
    mean = F.round(avg("metric_value").cast("decimal(32,12)"), 4).cast("double")
    return (
        monitor.filter(
            (col("check_date") >= window_start(today, days)) & (col("is_abnormal") == 1)
        )
        .groupBy("table_name", "metric_name")
        .agg(count("*").alias("abnormal_count"), mean.alias("avg_value"))
    )


def null_profile(df: DataFrame, max_ratio: float = MAX_NULL_RATIO) -> DataFrame:
    """Return the null count and null ratio for each column."""
    null_counts = df.selectExpr(
        "count(*) AS row_count",
        *(f"count(*) - count({name}) AS {name}" for name in df.columns),
    )
    null_ratio = safe_divide("null_count", "row_count")
    return null_counts.unpivot("row_count", None, "column_name", "null_count").select(
        "column_name",
        "row_count",
        "null_count",
        null_ratio.alias("null_ratio"),
        _abnormal_flag(null_ratio > max_ratio),
    )


def _compute_duplicate_stats(
    df: DataFrame, row_count: Column, distinct_keys: Column
) -> DataFrame:
    counts = df.agg(row_count.alias("row_count"), distinct_keys.alias("distinct_keys"))
    return counts.withColumn(
        "duplicate_ratio",
        safe_divide(col("row_count") - col("distinct_keys"), "row_count"),
    )


def duplicate_profile(
    df: DataFrame, keys: Sequence[str], max_ratio: float = MAX_DUPLICATE_RATIO
) -> DataFrame:
    """Return one row of exact duplicate key statistics. Nulls in a key are treated as equal."""
    duplicate_stats = _compute_duplicate_stats(
        df.groupBy(*keys).count(), coalesce(F.sum("count"), lit(0)), count("*")
    )
    return duplicate_stats.select(
        "*", _abnormal_flag(col("duplicate_ratio") > max_ratio)
    )


def duplicate_estimate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate `duplicate_profile` without shuffling keys. Accurate enough to detect data loaded twice."""
    return _compute_duplicate_stats(
        df, count("*"), least(estimate_distinct(*keys, precision=16), count("*"))
    )


def freshness_profile(
    df: DataFrame, column: str, max_hours: int, checked_at: datetime
) -> DataFrame:
    """Return one row with the column's latest timestamp and its age in hours."""
    age_hours = _hours_since(col("latest_time"), checked_at)
    return df.agg(F.max(column).alias("latest_time")).select(
        "latest_time",
        age_hours.alias("hours_since_last"),
        lit(max_hours).alias("threshold"),
        _abnormal_flag(age_hours > max_hours),
    )


def reconcile_keys(
    source_keys: DataFrame,
    target_keys: DataFrame,
    max_ratio: float = MAX_COUNT_DIFFERENCE,
) -> DataFrame:
    """Compare two single-column key DataFrames, returning one row with their row counts and unmatched key counts."""
    tagged = source_keys.toDF("key").withColumn("in_source", lit(True))
    tagged = tagged.union(target_keys.withColumn("in_source", lit(False)))
    key_counts = tagged.groupBy("key").agg(
        count_if("in_source").alias("sources"),
        count_if(~col("in_source")).alias("targets"),
    )
    source_count, target_count = (
        coalesce(F.sum(side), lit(0)) for side in ("sources", "targets")
    )
    diff_ratio = safe_divide(F.abs(source_count - target_count), source_count)
    return key_counts.agg(
        source_count.alias("source_count"),
        target_count.alias("target_count"),
        diff_ratio.alias("diff_ratio"),
        _abnormal_flag(diff_ratio > max_ratio),
        count_if(col("targets") == 0).alias("missing_keys"),
        count_if(col("sources") == 0).alias("extra_keys"),
    )


def enum_profile(
    df: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return one row with the column's valid, null and invalid value counts."""
    is_allowed = col(column).isin(*allowed_values)
    return df.agg(
        lit(column).alias("column_name"),
        count_if(is_allowed).alias("valid_rows"),
        count_if(isnull(column)).alias("null_rows"),
        count_if(~is_allowed).alias("invalid_rows"),
    )


def enum_violations(
    df: DataFrame, id_column: str, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return the id and value of each row whose value is null or not in `allowed_values`."""
    rules = {
        "null_value": f"{column} IS NOT NULL",
        "unknown_value": f"{column} IN {sql_list(allowed_values)}",
    }
    return filter_rejected_rows(df, rules).selectExpr(
        f"'{column}' AS column_name",
        f"{id_column} AS row_id",
        f"{column} AS value",
        "reason",
    )
