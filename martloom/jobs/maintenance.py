"""Table maintenance: bootstrapping, compaction, retention and export."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from martloom.functions.clock import timestamp_literal
from martloom.operators.combining import sum_by_key, union_with_label
from martloom.plans.product_vectors import current_items
from martloom.session import run_concurrently
from martloom.sources.schemas import TIME
from martloom.storage import catalog
from martloom.storage.scratch import materialize
from martloom.storage.table import Table, TableSpec
from martloom.storage.warehouse import Warehouse

# Retention period per table, measured from the timestamp the table is partitioned by.
RETENTION_POLICIES = (
    (catalog.FACT_ORDER_DETAIL, "2 YEARS"),
    (catalog.FACT_USER_BEHAVIOR, "6 MONTHS"),
    (catalog.ORDER_VECTORS, "6 MONTHS"),
    (catalog.DOCUMENT_STORE, "6 MONTHS"),
    (catalog.QUERY_LOG, "30 DAYS"),
)

# Tables previously populated by the search service. Extracts contain them under the same names.
SERVICE_TABLES = (catalog.PRODUCT_VECTORS, catalog.DOCUMENT_STORE, catalog.QUERY_LOG)


def adopt(rows: DataFrame, table: Table) -> None:
    """Bootstrap a table by overwriting it with external rows. Warehouse-only columns are set to null."""
    table.overwrite(
        rows.withColumns(
            {name: lit(None) for name in table.spec.columns if name not in rows.columns}
        )
    )


def compact_product_vectors(warehouse: Warehouse) -> DataFrame:
    """Compact the vector table to the latest row per product, and return those rows with their `version_count`."""
    table = warehouse[catalog.PRODUCT_VECTORS]
    vectors = table.current()
    counts = materialize(
        vectors.groupBy("product_id").agg(count("*").alias("version_count")),
        "version-counts",
    )
    table.rewrite(current_items(vectors))
    return table.read().join(counts, "product_id")


def compact_sums(table: Table) -> None:
    """Aggregate the partial sums appended by incremental loads into one row per key."""
    table.rewrite(sum_by_key(table.current(), table.spec.keys))


def expire_rows(table: Table, lifetime: str, now: datetime) -> DataFrame:
    """Delete rows at least `lifetime` old, and return `kept_rows` and `expired_rows` counts per partition.

    The expiry scan prunes partitions after the cutoff. Only the latest affected partition can have rows to rewrite.
    """
    table.recover()
    cutoff = (
        table.spark.range(1)
        .select(timestamp_literal(now) - expr(f"INTERVAL {lifetime}"))
        .first()[0]
    )
    is_expired = col(table.spec.partitioning.source).cast(TIME) <= timestamp_literal(
        cutoff
    )
    period = table.partition().alias("period")

    expired_df = table.read_days(last=cutoff.date()).filter(is_expired)
    expired_counts = (
        expired_df.groupBy(period).agg(count("*").alias("expired_rows")).toArrow()
    )
    if affected_periods := expired_counts["period"].to_pylist():
        table.rewrite(
            table.read([max(affected_periods)]).filter(~is_expired), affected_periods
        )

    retained_counts = table.read().groupBy(period).agg(count("*").alias("kept_rows"))
    counts = retained_counts.join(
        table.spark.createDataFrame(expired_counts), "period", "full"
    ).fillna(0)
    return counts.withColumn("period", col("period").cast("string"))


def apply_retention(
    warehouse: Warehouse,
    now: datetime,
    policies: Iterable[tuple[TableSpec, str]] = RETENTION_POLICIES,
) -> DataFrame:
    """Run `expire_rows` on each existing table in `policies`, and return the combined counts."""
    jobs = {
        spec.name: partial(expire_rows, warehouse[spec], lifetime, now)
        for spec, lifetime in policies
        if warehouse[spec].exists()
    }
    if not jobs:
        raise FileNotFoundError(
            f"{warehouse.root.path} holds no table with a retention period."
        )
    return union_with_label(
        dict(zip(jobs, run_concurrently(warehouse.spark, *jobs.values()))), "table_name"
    )


def export_json(rows: DataFrame, output_dir: str) -> DataFrame:
    """Write rows as JSON Lines, overwriting any previous export, and read them back with the same schema."""
    rows.write.mode("overwrite").json(output_dir, ignoreNullFields=False)
    return rows.sparkSession.read.json(output_dir, schema=rows.schema, mode="FAILFAST")
