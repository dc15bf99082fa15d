"""Partition rows by output file, so that transformations and the write share a single shuffle."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienbook.operators.skew import task_count
from lienbook.session import create_small_dataframe
from lienbook.sources.layouts import Fields, to_ddl


class BalancedFilePartitioner:
    """Distributes rows evenly across tasks of bounded size, co-locating a loan's rows within each output partition.

    ``partition_fields`` are the columns that determine a row's output directory, and ``row_counts`` maps their values
    to row counts. Output partitions get consecutive offset ranges, and the combined range is divided equally among
    tasks, so a large partition is split and small ones share a task.
    """

    def __init__(
        self,
        spark: SparkSession,
        partition_fields: Fields,
        row_counts: Mapping[tuple, int],
    ):
        self._folders = partition_fields
        self._sizes = row_counts
        self._tasks = task_count(spark, sum(row_counts.values()))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``file`` column, which depends only on a row's output partition and loan number."""
        if not self._tasks:
            return df.withColumn("file", F.xxhash64(*self._folders))
        *starts, total_rows = accumulate(self._sizes.values(), initial=0)
        ranges = [
            (*partition, start, size)
            for (partition, size), start in zip(
                self._sizes.items(), starts, strict=True
            )
        ]
        ranges_df = create_small_dataframe(
            df.sparkSession,
            ranges,
            f"{to_ddl(self._folders)}, _start bigint, _size bigint",
        )
        offset = "coalesce(_start + pmod(xxhash64(loan_sequence_number), _size), 0)"
        file_id = F.expr(f"int({offset} DIV {math.ceil(total_rows / self._tasks)})")
        joined = df.join(F.broadcast(ranges_df), list(self._folders), "left")
        return joined.withColumn("file", file_id).drop("_start", "_size")

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition the output of :meth:`assign` by ``file``. For small inputs, Spark picks the partition count."""
        return (
            df.repartitionById(self._tasks, "file")
            if self._tasks
            else df.repartition("file")
        )
