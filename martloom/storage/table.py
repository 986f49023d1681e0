"""A partitioned Parquet table with idempotent updates that can be retried after an interruption.

Every update is a standard Spark write. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martloom.session import run_concurrently
from martloom.sources.schemas import Columns, to_ddl
from martloom.storage.location import Location
from martloom.storage.scratch import held

# Consecutive IDs share a partition, so partitions are added as a table grows and recent rows span only a few.
# After this many ranges, IDs wrap around to the first partition.
MAX_ID_RANGES = 4096

# Maps each partition column to the SQL template that derives its integer value from a source column.
PARTITION_EXPRESSIONS = {
    "month": "year({source}) * 100 + month({source})",
    "week": "extract(YEAROFWEEK FROM {source}) * 100 + weekofyear({source})",
    "day": "year({source}) * 10000 + month({source}) * 100 + day({source})",
    "id_range": f"int(pmod(shiftright({{source}}, {{id_bits}}), {MAX_ID_RANGES}))",
}


@dataclass(frozen=True)
class Partitioning:
    """A partition scheme that applies `PARTITION_EXPRESSIONS[name]` to the column or SQL expression `source`.

    `inside` names a coarser time period to use as the parent partition. An ID range spans 2 ** `id_bits` IDs.

    By default, rows are shuffled before writing so that each partition gets a few large files. Set
    `arrives_grouped` to skip the shuffle when the input is already roughly clustered by partition.
    """

    name: str
    source: str
    arrives_grouped: bool = False
    inside: str | None = None
    id_bits: int = 24


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table. Files are sorted by `sort_by`, so readers can skip row groups."""

    layer: str
    name: str
    columns: Columns
    keys: tuple[str, ...]
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()


def _is_pending(staged: Location) -> bool:
    """Return whether a directory holds a fully staged rewrite that has not finished publishing."""
    return bool((staged / "pending").read_text())


class Table:
    """Reads and writes a single table under the warehouse root."""

    def __init__(self, root: Location, spec: TableSpec):
        self.spark = root.spark
        self.spec = spec
        self.location = root / spec.layer / spec.name
        self._notes = root / "_meta" / spec.layer / spec.name
        self._rewrites = self._notes / "rewrites"

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.location.exists()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Fails if the table does not exist."""
        df = self._scan(self.location)
        if partitions is not None:
            df = df.filter(col(self.spec.partitioning.name).isin(*partitions))
        return df.select(*self.spec.columns)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table with `keys_df` on all columns of `keys_df`, reading only the relevant partitions."""
        if self._is_blank():
            return self.no_rows()
        return self.read(self.partitions_of(keys_df)).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def read_days(
        self, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Read a time-partitioned table from `first` to `last` inclusive, using partition pruning."""
        partition_column = self.spec.partitioning.name
        source = self.spec.partitioning.source
        df = self._scan(self.location)
        for comparison, day in ((">=", first), ("<=", last)):
            if day is not None:
                bound = f"DATE '{day.isoformat()}'"
                df = df.filter(
                    f"{partition_column} {comparison} {self._partition_sql(bound)}"
                )
                df = df.filter(f"date({source}) {comparison} {bound}")
        return df.select(*self.spec.columns)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.createDataFrame([], to_ddl(self.spec.columns)).limit(0)

    def current(self) -> DataFrame:
        """Recover any interrupted rewrite, then read the table (empty if missing). Intended for the writer."""
        self.recover()
        return self.read() if self.exists() else self.no_rows()

    def greatest(self, column: str) -> int:
        """Return the current maximum of an integer column, or 0 if the table is empty."""
        return self.current().agg(F.max(column)).first()[0] or 0

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return F.expr(self._partition_sql(self.spec.partitioning.source))

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values for the rows in `df`."""
        return [value for (value,) in df.select(self.partition()).distinct().collect()]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table. Existing rows are preserved if evaluating `df` fails."""
        if self._is_blank():
            self._writer(df).mode("overwrite").parquet(self.location.path)
        else:
            self.rewrite(df)

    def truncate(self) -> None:
        """Delete all rows if the table exists."""
        if self.exists():
            self.overwrite(self.no_rows())

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self.recover()
        # With the default attempt ID, Hadoop would also commit leftover output from a killed append.
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").parquet(self.location.path)

    def missing(
        self, df: DataFrame, keys: Collection[str] = (), among: Column | None = None
    ) -> DataFrame:
        """Return the rows of `df` whose key is not in the table. `among` filters the existing rows to check."""
        if self._is_blank():
            return df
        keys = keys or self.spec.keys
        existing_df = (
            self.read() if among is None else self._scan(self.location).filter(among)
        )
        existing_df = existing_df.selectExpr(
            *(f"{key} AS stored_{key}" for key in keys)
        )
        return df.join(
            existing_df,
            F.expr(" AND ".join(f"{key} <=> stored_{key}" for key in keys)),
            "left_anti",
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Append rows whose key does not yet exist in the target partitions. `df` is evaluated twice."""
        partition_filter = None
        if self.spec.partitioning and not self._is_blank():
            partition_filter = col(self.spec.partitioning.name).isin(
                self.partitions_of(df)
            )
        self.append(self.missing(df, among=partition_filter))

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. `df` is evaluated once."""
        if self._is_blank():
            self.append(df)
            return
        with held(df, "upserts") as upserts_df:
            self.merge(upserts_df, upserts_df.select(*self.spec.keys))

    def merge(
        self, df: DataFrame, replacing: DataFrame, within: list[int] | None = None
    ) -> None:
        """Delete existing rows that match `replacing` on all of its columns, then insert `df`.

        Only the affected partitions are rewritten. Finding them takes an extra pass over both DataFrames,
        unless the caller supplies them as `within`.
        """
        if self._is_blank():
            self.append(df)
            return
        join_keys = replacing.columns
        if within is None:
            source = self.spec.partitioning.source
            deletes_df = (
                replacing
                if source in join_keys
                else self.read().join(replacing, join_keys, "left_semi")
            )
            within = self.partitions_of(
                df.select(source).union(deletes_df.select(source))
            )
        if within:
            retained_df = self.read(within).join(replacing, join_keys, "left_anti")
            self.rewrite(retained_df.unionByName(self._conform(df)), within)

    def replace_days(self, df: DataFrame, start_date: date) -> None:
        """Replace rows dated `start_date` or later with `df`, preserving earlier rows in the boundary partition."""
        if self._is_blank():
            self.append(df)
            return
        boundary = self.spark.sql(
            "SELECT " + self._partition_sql(f"DATE '{start_date.isoformat()}'")
        ).first()[0]
        retained_df = self.read([boundary]).filter(
            col(self.spec.partitioning.source).cast("date") < start_date
        )
        stale_partitions = [
            partition
            for partition in self._partitions_in(self.location)
            if partition >= boundary
        ]
        self.rewrite(retained_df.unionByName(self._conform(df)), stale_partitions)

    def rewrite(self, df: DataFrame, partitions: Collection[int] | None = None) -> None:
        """Overwrite `partitions` plus any partitions present in `df`, or the whole table if `partitions` is None.

        `df` may be derived from `current`. It is staged before any data is overwritten, so a failure
        leaves either an unchanged table or a staged rewrite that `recover` can complete.
        """
        self.recover()
        with self._rewrites.subfolder_until_done(
            "rewrite", unless=_is_pending
        ) as staged:
            self._writer(df).parquet((staged / "rows").path)
            (staged / "pending").write_text(
                json.dumps(None if partitions is None else list(partitions))
            )
            self._publish(staged)

    def recover(self) -> None:
        """Complete any interrupted rewrite. Called before every write."""
        for name in self._rewrites.names():
            if _is_pending(self._rewrites / name):
                self._publish(self._rewrites / name)

    def _is_blank(self) -> bool:
        self.recover()
        return not self.location.names()

    def _publish(self, staged: Location) -> None:
        partitions = json.loads((staged / "pending").read_text())
        df = self._scan(staged / "rows")
        writer = self._writer(df, regroup=False).mode("overwrite")
        if partitions is None:
            writer.parquet(self.location.path)
        else:
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.location.path
            )
            existing = self._partitions_in(self.location)
            to_clear = (
                existing.keys() - self._partitions_in(staged / "rows").keys()
            ).intersection(partitions)
            run_concurrently(
                self.spark,
                *(
                    partial(self._empty_partition, existing[value])
                    for value in to_clear
                ),
            )
        (staged / "pending").write_text("")

    def _empty_partition(self, partition_dir: Location) -> None:
        self.no_rows().write.mode("overwrite").parquet(partition_dir.path)

    @property
    def _partition_columns(self) -> list[str]:
        partitioning = self.spec.partitioning
        return (
            [name for name in (partitioning.inside, partitioning.name) if name]
            if partitioning
            else []
        )

    def _partition_sql(self, source: str, name: str | None = None) -> str:
        partitioning = self.spec.partitioning
        return PARTITION_EXPRESSIONS[name or partitioning.name].format(
            source=source, id_bits=partitioning.id_bits
        )

    def _partitions_in(self, root: Location) -> dict[int, Location]:
        directories = [root]
        for _ in self._partition_columns:
            directories = [
                directory / name
                for directory in directories
                for name in directory.names()
            ]
        return {
            int(directory.path.rpartition("=")[2]): directory
            for directory in directories
        }

    def _scan(self, directory: Location) -> DataFrame:
        schema = {**self.spec.columns, **dict.fromkeys(self._partition_columns, "int")}
        return self.spark.read.schema(to_ddl(schema)).parquet(directory.path)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.spec.columns.items()
            )
        )

    def _writer(self, df: DataFrame, regroup: bool = True) -> DataFrameWriter:
        df = self._conform(df)
        if partitioning := self.spec.partitioning:
            partition_exprs = {
                name: self._partition_sql(partitioning.source, name)
                for name in self._partition_columns
            }
            df = df.withColumns(
                {name: F.expr(expr) for name, expr in partition_exprs.items()}
            )
            if regroup and not partitioning.arrives_grouped:
                # Unlike repartition, a rebalance splits a skewed partition across multiple tasks.
                df = df.hint("rebalance", partitioning.name)
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*self._partition_columns, *self.spec.sort_by)
        return df.write.partitionBy(*self._partition_columns).option(
            "partitionOverwriteMode", "static"
        )
