"""The warehouse: a folder of Parquet tables.

Fact tables are partitioned as ``<table>/load_id=*/agency_id=*/batch=*``. Loads only add new partitions, and readers
use the load log to find each batch's current version. Loading or reloading a batch is therefore atomic across all
tables, and partial output from an interrupted load is never read. Only one process may load at a time.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.agencies import AGENCIES, BATCH_KEY
from lienbook.session import run_concurrently, create_small_dataframe
from lienbook.sources.layouts import Fields, to_ddl
from lienbook.storage import files, schemas
from lienbook.storage.load_log import LOADED, REJECTED, LoadLog, LogEntry, latest

REJECTED_LINES = "rejected_lines"

# Maximum on-disk Parquet size for broadcasting a lookup table. The in-memory size is about ten times larger.
BROADCAST_FILE_BYTES = 16 * 2**20

_BATCHED_TABLES: dict[str, Fields] = {
    **schemas.FACT_TABLES,
    REJECTED_LINES: schemas.REJECTED_LINES,
}
_PARTITIONS: Fields = {"load_id": "string", "agency_id": "int", "batch": "string"}

# Empty placeholder partition that stores each fact table's schema, so any Parquet reader can open an empty warehouse.
_SCHEMA_PARTITION_PATH = "load_id=schema/agency_id=0/batch=schema"

# Parquet stores min/max column statistics per page. This sort order lets date and loan filters skip most of a file,
# much like an index.
_FILE_SORT_ORDER = {
    "loans": ["id"],
    "monthly_observations": ["year(date)", "loan_id", "date"],
    "zero_balance_monthly_observations": ["loan_id", "date"],
}


class Warehouse:
    """Reads and writes the tables of the warehouse in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.log = LoadLog(spark, f"{self.folder}/load_log")

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open an existing warehouse. Raises if it is missing, so a mistyped path is not treated as an empty one."""
        warehouse = cls(spark, folder)
        if not warehouse.exists():
            raise FileNotFoundError(f"{folder} holds no warehouse; initialise it first")
        return warehouse

    def exists(self) -> bool:
        """Return whether the warehouse has been created."""
        return files.exists(self.spark, f"{self.folder}/agencies")

    def create(self, lookups: Mapping[str, DataFrame]) -> None:
        """Create any missing tables, populate the agencies table and overwrite the given lookup tables.

        Lookup columns are mapped by position. Loaded batches and lender ids are preserved.
        """
        lookup_dfs = {"agencies": agency_table(self.spark), **lookups}
        run_concurrently(
            self.spark,
            *[
                partial(self._replace_lookup, name, df)
                for name, df in lookup_dfs.items()
            ],
            *[
                partial(self._declare, name)
                for name in schemas.TABLES
                if name not in lookup_dfs
            ],
        )

    def _replace_lookup(self, name: str, df: DataFrame) -> None:
        renamed_df = df.toDF(*schemas.LOOKUP_TABLES[name])
        renamed_df.hint("rebalance").write.parquet(
            f"{self.folder}/{name}", mode="overwrite"
        )

    def _declare(self, name: str) -> None:
        empty_df = create_small_dataframe(self.spark, [], to_ddl(schemas.TABLES[name]))
        if name in schemas.FACT_TABLES:
            empty_df.drop(*_PARTITIONS).write.parquet(
                f"{self.folder}/{name}/{_SCHEMA_PARTITION_PATH}", mode="ignore"
            )
        else:
            empty_df.write.parquet(f"{self.folder}/{name}", mode="ignore")

    def table(self, name: str, as_of: Sequence[LogEntry] | None = None) -> DataFrame:
        """Read a table by name. Fact tables include only committed batches, with ``agency_id`` and ``batch`` columns.

        Tables read ``as_of`` the same log entries form a consistent snapshot, even if a load commits concurrently.
        """
        if name not in schemas.FACT_TABLES:
            return self.spark.read.schema(to_ddl(schemas.TABLES[name])).parquet(
                f"{self.folder}/{name}"
            )
        loaded = [
            entry
            for entry in (self.log.entries() if as_of is None else as_of)
            if entry.status == LOADED
        ]
        return self._read_batches(name, loaded, latest(loaded))

    def lookup(self, name: str) -> DataFrame:
        """Read a table for a join, adding a broadcast hint to avoid a shuffle if its files are small enough."""
        can_broadcast = (
            files.size(self.spark, f"{self.folder}/{name}") <= BROADCAST_FILE_BYTES
        )
        return F.broadcast(self.table(name)) if can_broadcast else self.table(name)

    def rejected_lines(self) -> DataFrame:
        """Return the invalid lines of batches whose latest load was rejected."""
        entries = self.log.entries()
        return self._read_batches(
            REJECTED_LINES,
            entries,
            [e for e in latest(entries) if e.status == REJECTED],
        )

    def _read_batches(
        self, name: str, written: Sequence[LogEntry], visible: Sequence[LogEntry]
    ) -> DataFrame:
        folder = f"{self.folder}/{name}"
        schema = to_ddl({**_BATCHED_TABLES[name], **_PARTITIONS})
        loads = {f"load_id={entry.load_id}" for entry in visible}.intersection(
            files.find(self.spark, folder, "*")
        )
        if not loads:
            return create_small_dataframe(self.spark, [], schema).drop("load_id")
        df = (
            self.spark.read.schema(schema)
            .option("basePath", folder)
            .parquet(*[f"{folder}/{load}" for load in loads])
        )
        if superseded := [
            f"{e.load_id}/{e.agency_id}/{e.batch}" for e in set(written) - set(visible)
        ]:
            df = df.where(~F.concat_ws("/", *_PARTITIONS).isin(superseded))
        return df.select(*_stored_columns(name))

    def write_batches(
        self, name: str, df: DataFrame, load_id: str, *, filed: bool = False
    ) -> None:
        """Write one load's rows to a batched table. Readers do not see them until the load is committed to the log.

        By default, a rebalance splits large batches across tasks and coalesces small ones to produce evenly sized
        files. Set ``filed`` to skip the rebalance when ``df`` is already partitioned for writing.
        """
        # Sort expressions are re-evaluated on every comparison, so precompute them as columns.
        sort_exprs = _FILE_SORT_ORDER.get(name, [])
        sort_cols = {
            expr if expr.isidentifier() else f"_order_{i}": F.expr(expr)
            for i, expr in enumerate(sort_exprs)
        }
        # Spark optimizes constants out of a sort. If that removes a partition column, the writer re-sorts by the
        # partition columns alone. Make agency_id non-foldable to preserve the sort order in single-agency loads.
        non_foldable_df = df.withColumn(
            "agency_id", F.expr("if(batch IS NULL, NULL, agency_id)")
        )
        output_df = non_foldable_df.select(*_stored_columns(name))
        output_df = output_df if filed else output_df.hint("rebalance", *BATCH_KEY)
        sorted_df = (
            output_df.withColumns(sort_cols)
            .sortWithinPartitions(*BATCH_KEY, *sort_cols)
            .select(*output_df.columns)
        )
        sorted_df.write.partitionBy(*BATCH_KEY).parquet(
            f"{self.folder}/{name}/load_id={load_id}"
        )

    def add_lenders(self, lenders_df: DataFrame) -> None:
        """Append to the lender dimension. Names added by a load that later fails are harmless and keep their ids."""
        lenders_df.select(*schemas.SERVICERS).write.parquet(
            f"{self.folder}/servicers", mode="append"
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced fact table partitions: superseded batch versions and output from uncommitted loads.

        The warehouse never deletes them, because a running query may still be reading a recently superseded version.
        """
        in_use = {
            f"load_id={e.load_id}/agency_id={e.agency_id}/batch={e.batch}"
            for e in self.log.finished()
        }
        return [
            f"{self.folder}/{name}/{partition}"
            for name in schemas.FACT_TABLES
            for partition in files.find(
                self.spark, f"{self.folder}/{name}", "load_id=*/agency_id=*/batch=*"
            )
            if unquote(partition) not in in_use and partition != _SCHEMA_PARTITION_PATH
        ]


def agency_table(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with the id and name of each agency."""
    return create_small_dataframe(
        spark,
        [(agency.id, agency.name) for agency in AGENCIES],
        to_ddl(schemas.TABLES["agencies"]),
    )


def _stored_columns(name: str) -> list[str]:
    return list(dict.fromkeys([*_BATCHED_TABLES[name], *BATCH_KEY]))
