"""The warehouse's persistent commit log, tracking completed batches and the load that contains each one."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from lienbook.session import create_small_dataframe
from lienbook.storage import files

LOADED, REJECTED = "loaded", "rejected"


@dataclass(frozen=True)
class LogEntry:
    """The outcome of one batch in one load. Rejected batches also record the ``fingerprint`` of their files."""

    agency_id: int
    batch: str
    status: str
    run: int
    load_id: str
    fingerprint: str = ""


class LoadLog:
    """A commit log stored as one empty marker file per started run and one JSON file per committed load.

    The log has one line per batch per load, a few hundred in total, regardless of batch row counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def begin_run(self) -> int:
        """Allocate the next run number, starting at 1. Numbers of interrupted runs are not reused."""
        run = (
            max(
                map(int, files.find(self.spark, f"{self.folder}/runs", "[0-9]*")),
                default=0,
            )
            + 1
        )
        files.write_text(
            self.spark, f"{self.folder}/runs/{run:06d}", "", overwrite=False
        )
        return run

    def commit(self, load_id: str, entries: Iterable[LogEntry]) -> None:
        """Commit a load, atomically making its rows visible in all tables."""
        json_lines = "".join(json.dumps(asdict(entry)) + "\n" for entry in entries)
        files.write_text_atomically(
            self.spark, f"{self.folder}/loads/{load_id}.json", json_lines
        )

    def entries(self) -> list[LogEntry]:
        """Return all entries, oldest load first."""
        paths = files.find(self.spark, self.folder, "loads/*.json")
        contents = [
            files.read_text(self.spark, f"{self.folder}/{path}") for path in paths
        ]
        return [
            LogEntry(**json.loads(line))
            for text in contents
            for line in text.splitlines()
        ]

    def finished(self) -> list[LogEntry]:
        """Return the entry for each batch's latest successful load, which is the version readers see."""
        return latest(entry for entry in self.entries() if entry.status == LOADED)

    def finished_table(self) -> DataFrame:
        """Return one row per loaded batch, with the run that loaded it and whether it replaced an earlier version."""
        loaded = [entry for entry in self.entries() if entry.status == LOADED]
        initial_loads = set(latest(reversed(loaded)))
        rows = [
            (entry.agency_id, entry.batch, entry.run, entry not in initial_loads)
            for entry in latest(loaded)
        ]
        return create_small_dataframe(
            self.spark,
            rows,
            "agency_id int, batch string, finished_in_run int, reloaded boolean",
        )


def latest(entries: Iterable[LogEntry]) -> list[LogEntry]:
    """Deduplicate entries by agency and batch, keeping the last occurrence."""
    return list({(entry.agency_id, entry.batch): entry for entry in entries}.values())
