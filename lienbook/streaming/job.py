"""Shared streaming code: the monthly history source and base classes for exactly-once processing across restarts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from lienbook.agencies import AGENCIES, Agency
from lienbook.operators.normalize import normalize_history
from lienbook.session import configured, union_by_name
from lienbook.sources.layouts import Fields, to_ddl
from lienbook.sources.staged import STAGED_TABLES
from lienbook.storage.incremental import IncrementalTable

# Default to RocksDB because per-loan state is too large for the executor heap. Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Soft limit on input size per micro-batch when processing a backlog. Each micro-batch reads at least one file.
MAX_MICRO_BATCH_BYTES = 16 * 2**30

# By default Spark ignores new files more than a week older than the newest it has seen. Moved and unzipped files keep
# their original modification times, so the age limit is effectively disabled.
_UNLIMITED_MAX_FILE_AGE = "3650000d"


def create_file_stream_reader(
    spark: SparkSession, micro_batch_bytes: int
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of age, in size-limited micro-batches."""
    return spark.readStream.options(
        maxFileAge=_UNLIMITED_MAX_FILE_AGE, maxBytesPerTrigger=micro_batch_bytes
    )


def read_history_stream(
    spark: SparkSession,
    landing_folder: str,
    agencies: Sequence[Agency] = AGENCIES,
    micro_batch_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> DataFrame:
    """Stream normalised monthly records from Parquet files at any depth under ``<landing_folder>/<history table>``."""

    def read_agency_stream(agency: Agency) -> DataFrame:
        reader = create_file_stream_reader(spark, micro_batch_bytes).schema(
            to_ddl(STAGED_TABLES[agency.history_table])
        )
        return normalize_history(
            reader.parquet(
                f"{landing_folder}/{agency.history_table}", recursiveFileLookup=True
            ),
            agency,
        )

    return union_by_name(map(read_agency_stream, agencies))


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in ``folder`` and resumes from there on restart."""

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def process(self, batch_df: DataFrame, increment: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark replays the micro-batch after a failure."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="10 minutes"``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        defaults = {
            name: value
            for name, value in _STATE_DEFAULTS.items()
            if self.spark.conf.get(name, None) is None
        }
        with configured(self.spark, defaults):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


class TableJob(StreamJob):
    """A streaming job that maintains a single table, writing one increment per micro-batch."""

    fields: ClassVar[Fields]
    key: ClassVar[Sequence[str]]
    date: ClassVar[str | None] = None

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = IncrementalTable(
            spark, f"{folder}/table", self.fields, self.key, self.date
        )

    def process(self, batch_df: DataFrame, increment: int) -> None:
        if increment in self.table.increments():
            # This micro-batch is already committed, but it must still be evaluated to advance the streaming state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self.store(batch_df, increment)

    def store(self, batch_df: DataFrame, increment: int) -> None:
        """Upsert a micro-batch that has not yet been committed to the table."""
        self.table.upsert(batch_df, increment)

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.table.read()
