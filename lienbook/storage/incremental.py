"""A merge-on-read Parquet table that supports appends and upserts in numbered increments.

Parquet files are immutable, and rewriting a large table for each small increment would cause heavy write
amplification. Each increment therefore writes only its own rows, under ``increment=N/kind=insert`` or ``kind=update``,
and reads drop superseded rows with an anti-join. Year partitions with many updates are compacted into a snapshot to
keep that join small. An increment is committed only once its marker file exists, so a partially written increment can
be retried.
"""

import datetime
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.session import create_small_dataframe
from lienbook.sources.layouts import Fields, to_ddl
from lienbook.storage import files

_INSERT = "insert"
_UPDATE = "update"
_SNAPSHOT = "snapshot"

# Placeholder ``year`` partition value for tables without a date column.
_SINGLE_PARTITION = "all"


class _Part(NamedTuple):
    increment: int
    kind: str
    year: str


class IncrementalTable:
    """An incrementally updated table stored in ``folder``. Upserts match on ``key``.

    If a ``date`` column is given, it must be functionally dependent on the key. The table is then partitioned by year
    with files sorted by date, so month filters benefit from partition pruning and Parquet page skipping. Partitioning
    by month would spread each increment's late-arriving rows over hundreds of small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Fields,
        key: Sequence[str] = (),
        date: str | None = None,
        snapshot_every: int = 24,
    ):
        self.spark = spark
        self.folder = folder
        self.fields = fields
        self.key = list(key)
        self.date = date
        self.snapshot_every = snapshot_every

    def increments(self) -> list[int]:
        """Return the committed increment numbers in ascending order."""
        return self._marked("increments")

    def append(self, df: DataFrame, increment: int, *, filed: bool = False) -> None:
        """Append rows. Set ``filed`` to skip the rebalance when ``df`` is already partitioned for writing."""
        self._write(df, f"increment={increment}/kind={_INSERT}", filed=filed)
        self._mark("increments", increment)

    def upsert(
        self,
        df: DataFrame,
        increment: int,
        may_replace: Column | None = None,
        *,
        filed: bool = False,
    ) -> None:
        """Upsert rows by key. ``df`` must contain at most one row per key.

        ``may_replace`` can be false for rows with known new keys, which are written as inserts to make reads cheaper.
        """
        if may_replace is None:
            self._write(df, f"increment={increment}/kind={_UPDATE}", filed=filed)
        else:
            kind = F.when(may_replace, _UPDATE).otherwise(_INSERT)
            self._write(
                df.withColumn("kind", kind),
                f"increment={increment}",
                "kind",
                filed=filed,
            )
        self._mark("increments", increment)
        if len(self.increments()) >= self.snapshot_every:
            self._compact(increment)

    def read(
        self,
        months: Collection[datetime.date] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table as of the last committed increment, optionally restricted to ``months``.

        ``key_filter`` may filter rows by key. It is applied at scan time, before any shuffle.
        """
        if months is None:
            return self._resolve(self._live_parts(), key_filter)
        parts = [
            part
            for part in self._live_parts()
            if int(part.year) in {month.year for month in months}
        ]
        return self._resolve(
            parts,
            lambda df: key_filter(df.where(_month_range_predicate(self.date, months))),
        )

    def read_increment(self, increment: int) -> DataFrame:
        """Read the rows written by one committed increment."""
        return self._scan(
            [part for part in self._parts(increment) if part.kind != _SNAPSHOT]
        ).select(*self.fields)

    def rows_per_month(
        self, months: Collection[datetime.date]
    ) -> Counter[datetime.date]:
        """Count stored rows per month, including superseded ones. Requires a date column and reads only that column."""
        parts = [
            part
            for part in self._live_parts()
            if int(part.year) in {month.year for month in months}
        ]
        row_counts = Counter()
        for day, count in (
            self._scan(parts)
            .where(_month_range_predicate(self.date, months))
            .groupBy(self.date)
            .count()
            .collect()
        ):
            row_counts[day.replace(day=1)] += count
        return row_counts

    def _resolve(
        self, parts: Sequence[_Part], key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        df = key_filter(self._scan(parts))
        min_increments = {
            part.year: part.increment for part in sorted(parts, reverse=True)
        }
        if updates := [
            part
            for part in parts
            if part.kind == _UPDATE and part.increment > min_increments[part.year]
        ]:
            updates_df = key_filter(self._scan(updates))
            join_condition = [
                *[df[name] == updates_df[name] for name in self.key],
                df["increment"] < updates_df["increment"],
            ]
            df = df.join(updates_df, join_condition, "left_anti")
        return df.select(*self.fields)

    def _compact(self, increment: int) -> None:
        """Compact each year with at least ``snapshot_every`` updates into a snapshot that supersedes its old parts."""
        live_parts = self._live_parts()
        update_counts = Counter(
            part.year for part in live_parts if part.kind == _UPDATE
        )
        if parts_to_compact := [
            part
            for part in live_parts
            if update_counts[part.year] >= self.snapshot_every
        ]:
            self._write(
                self._resolve(parts_to_compact, lambda df: df),
                f"increment={increment}/kind={_SNAPSHOT}",
            )
            self._mark("snapshots", increment)

    def _live_parts(self) -> list[_Part]:
        """Return each year's latest snapshot, if any, and all committed deltas after it."""
        committed = set(self.increments())
        snapshots = set(self._marked("snapshots"))
        parts = [
            part
            for part in self._parts()
            if part.increment in (snapshots if part.kind == _SNAPSHOT else committed)
        ]
        latest = {part.year: part for part in parts if part.kind == _SNAPSHOT}
        deltas = [
            part
            for part in parts
            if part.year not in latest or part.increment > latest[part.year].increment
        ]
        return [*latest.values(), *deltas]

    def _parts(self, increment: int | str = "*") -> list[_Part]:
        paths = files.find(
            self.spark, self.folder, f"increment={increment}/kind=*/year=*"
        )
        partition_values = [
            [segment.partition("=")[2] for segment in path.split("/")] for path in paths
        ]
        return sorted(
            _Part(int(number), kind, year) for number, kind, year in partition_values
        )

    def _write(
        self, df: DataFrame, path: str, *partition_cols: str, filed: bool = False
    ) -> None:
        year = F.year(self.date) if self.date else F.lit(_SINGLE_PARTITION)
        df = df.select(*self.fields, *partition_cols, year.alias("year"))
        if self.date:
            # Rebalance to split large years across files and avoid small files for the rest.
            df = df if filed else df.hint("rebalance", "year")
            df = df.sortWithinPartitions(*partition_cols, "year", self.date)
        # Static overwrite clears any partial output from an earlier attempt at this increment.
        writer = df.write.partitionBy(*partition_cols, "year").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(f"{self.folder}/{path}", mode="overwrite", compression="zstd")

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        schema = f"{to_ddl(self.fields)}, increment bigint, kind string, year string"
        if not parts:
            return create_small_dataframe(self.spark, [], schema)
        paths = [
            f"{self.folder}/increment={part.increment}/kind={part.kind}/year={part.year}"
            for part in parts
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _mark(self, marker_type: str, increment: int) -> None:
        files.write_text(self.spark, f"{self.folder}/_{marker_type}/{increment}", "")

    def _marked(self, marker_type: str) -> list[int]:
        return sorted(
            map(int, files.find(self.spark, f"{self.folder}/_{marker_type}", "[0-9]*"))
        )


def _month_range_predicate(date: str, month_starts: Collection[datetime.date]) -> str:
    """Build a predicate for Parquet pushdown, merging consecutive months into a single date range."""
    runs = []
    for month_start in sorted(month_starts):
        if not runs or (month_start - runs[-1][-1]).days > 31:
            runs.append([])
        runs[-1].append(month_start)
    return " OR ".join(
        [
            "false",
            *[
                f"{date} BETWEEN DATE '{run[0]}' AND last_day(DATE '{run[-1]}')"
                for run in runs
            ],
        ]
    )
