"""Detect benchmark contamination in training documents, both exact and near matches.

The benchmark is indexed in blocks of bounded size (:mod:`lienbook.llm.cgk`) and each block is broadcast, so documents
are searched without a shuffle. Texts are normalised by lowercasing and collapsing each run of ASCII punctuation and
whitespace to a single space. Edit distance is measured in UTF-8 bytes.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lienbook.llm.arrays import chunk_bounds, text_bytes
from lienbook.llm.cgk import MAX_PASSAGE_BYTES, SPACE, WINDOW_SIZES, PassageIndex
from lienbook.llm.columns import row_as_struct
from lienbook.storage.scratch import materialize_to_scratch

log = logging.getLogger(__name__)

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "distance": pa.int32(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and index settings for leak detection.

    A leak is an item that appears in a document with at most ``edit_rate`` edits per byte. ``target_recall`` applies to
    copies with that many random edits; recall is higher for closer copies, and every reported match is verified. Items
    over 512 bytes are split into passages, and a match on any of them is a leak. Items under ``min_item_bytes`` are
    skipped because they would match by chance. ``block_bytes`` limits the text size of each broadcast index.
    """

    edit_rate: float = 0.1
    target_recall: float = 0.95
    min_item_bytes: int = 24
    block_bytes: int = 2**20

    def __post_init__(self):
        if not 0 <= self.edit_rate < 0.5 or self.min_item_bytes < WINDOW_SIZES[0]:
            raise ValueError(
                f"the edit rate must be below 0.5, and items need {WINDOW_SIZES[0]} bytes at least"
            )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add a ``leaks`` array with the ``item_id``, edit ``distance``, ``start`` and ``end`` of each match in ``text``.

    ``benchmark_df`` has columns ``item_id`` and ``text``. Positions are character offsets. If an item occurs more than
    once, the closest match is reported, with ties going to the earliest. Null or empty text, or an empty benchmark,
    yields no leaks. Rows are searched independently, benchmark items are deduplicated, and any existing ``leaks``
    column is replaced.
    """
    docs_df = docs_df.drop("leaks")
    df = docs_df.select(
        row_as_struct(docs_df).alias("row"),
        F.array().cast(from_arrow_type(_LEAKS_TYPE)).alias("leaks"),
    )
    for block_idx, (item_ids, passages) in enumerate(
        _iter_passage_blocks(benchmark_df, config)
    ):
        if block_idx:
            # Materialise intermediate results so that each task holds only one broadcast index at a time.
            df = materialize_to_scratch(df, "leaks")
        index = PassageIndex.build(passages, config.edit_rate, config.target_recall)
        level = (
            logging.INFO if index.recall >= config.target_recall else logging.WARNING
        )
        log.log(
            level,
            "%d walks find %.1f%% of the most edited copies",
            index.coins.shape[1],
            100 * index.recall,
        )
        broadcast_index = docs_df.sparkSession.sparkContext.broadcast(
            (item_ids, tuple(index))
        )
        df = df.withColumn(
            "leaks",
            F.concat("leaks", _find_block_leaks(F.col("row.text"), broadcast_index)),
        )
    return df.select("row.*", F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak, preserving the input schema."""
    annotated_df = find_leaks(
        docs_df.select("text", row_as_struct(docs_df).alias("whole")),
        benchmark_df,
        config,
    )
    return annotated_df.where(F.size("leaks") == 0).select("whole.*")


class _Normalized(NamedTuple):
    """Concatenated normalised texts, with the lowercased source bytes and a ``kept`` mask of the bytes retained."""

    text: np.ndarray
    bounds: np.ndarray
    lowered: np.ndarray
    lowered_bounds: np.ndarray
    kept: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "_Normalized":
        lowered, lowered_bounds = text_bytes(pc.utf8_lower(texts))
        translated = np.frombuffer(
            lowered.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        keep_mask = translated != SPACE
        keep_mask[1:] |= translated[:-1] != SPACE
        bounds = lowered_bounds - np.searchsorted(
            np.flatnonzero(~keep_mask), lowered_bounds
        )
        return _Normalized(
            translated[keep_mask], bounds, lowered, lowered_bounds, keep_mask
        )

    def characters(self, row: int, start: int, end: int) -> tuple[int, int]:
        """Map a normalised byte range to character offsets in the row's original text."""
        row_slice = slice(self.lowered_bounds[row], self.lowered_bounds[row + 1])
        char_counts = np.cumsum(self.lowered[row_slice] & 0xC0 != 0x80)[
            self.kept[row_slice]
        ]
        return int(char_counts[start - self.bounds[row]]) - 1, int(
            char_counts[end - 1 - self.bounds[row]]
        )


def _iter_passage_blocks(
    benchmark_df: DataFrame, config: LeakSearchConfig
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Stream the benchmark to the driver and yield (item ids, passages) in blocks of bounded size."""
    items_df = (
        benchmark_df.select(F.col("item_id").cast("long"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    item_ids, passages, num_bytes = [], [], 0
    for item_id, text in items_df.orderBy("item_id", "text").toLocalIterator():
        item = _Normalized.of(pa.array([text])).text.tobytes().strip()
        if len(item) < config.min_item_bytes:
            continue
        for passage in _split_into_passages(item):
            if passages and num_bytes + len(passage) > config.block_bytes:
                yield item_ids, passages
                item_ids, passages, num_bytes = [], [], 0
            item_ids.append(item_id)
            passages.append(passage)
            num_bytes += len(passage)
    if passages:
        yield item_ids, passages


def _split_into_passages(item: bytes) -> Iterator[bytes]:
    """Recursively halve an item until each passage fits ``MAX_PASSAGE_BYTES``, preferring a nearby word boundary."""
    if len(item) <= MAX_PASSAGE_BYTES:
        yield item
        return
    split_pos = (
        item.find(b" ", len(item) // 2, len(item) * 2 // 3) + 1 or len(item) // 2
    )
    while item[split_pos] & 0xC0 == 0x80:
        split_pos += 1
    yield from _split_into_passages(item[:split_pos].rstrip())
    yield from _split_into_passages(item[split_pos:])


def _find_block_leaks(text: Column, broadcast_index: Broadcast) -> Column:
    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def search_block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids = broadcast_index.value[0]
        index = PassageIndex(*broadcast_index.value[1])
        for texts in batches:
            for offset, length in chunk_bounds(texts):
                normalized = _Normalized.of(texts.slice(offset, length))
                leaks = [[] for _ in range(length)]
                for row, passage_id, distance, start, end in index.search(
                    normalized.text, normalized.bounds
                ):
                    leaks[row].append(
                        (
                            item_ids[passage_id],
                            distance,
                            *normalized.characters(row, start, end),
                        )
                    )
                yield pa.array(leaks, _LEAKS_TYPE)

    return search_block(text)
