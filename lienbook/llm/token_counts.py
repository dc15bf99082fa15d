"""Exact token counts for every prefix of a text, using dynamic programming over byte-pair encoding (BPE).

A single left-to-right pass (:mod:`lienbook.llm.byte_pairs`) builds a table of the tokenizer's count for each prefix,
so truncation and token budget queries are table lookups that need no re-encoding.
"""

import gc
import json
import operator
import unicodedata
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import compress, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from lienbook.llm.arrays import ranges, text_chunks
from lienbook.llm.byte_pairs import EMPTY_CELL, BatchRecurrence, Cell, Recurrence

# Pre-tokenization rules of the supported tokenizers: normalised text is split into pieces that are encoded separately.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
PIECE_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])

# Per-task cache limits: a cache is cleared when full, and words over the length limit are never cached.
_CACHE_MAX_ENTRIES = 300_000
_CACHE_MAX_WORD_CHARS = 40

_KINDS = _LETTER, _DIGIT, _SYMBOL, _SPACE, _ENDED = (
    "letter",
    "digit",
    "symbol",
    "space",
    "ended",
)
_CONTRACTION_PREFIXES = frozenset(
    text[:length] for text in CONTRACTIONS for length in range(1, len(text))
)
_HANGUL_JAMO = range(0x1100, 0x1200)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    budgets: Mapping[str, int] | None = None,
    keep_table: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the full text's ``n_bytes`` and ``n_tokens`` for each input row, excluding added tokens.

    ``budgets`` maps extra output column names to token limits; each column holds the character length of the longest
    prefix within its limit. ``keep_table`` adds a ``prefix_tokens`` column with the token count of every prefix, for
    use with :func:`tokens_in_prefix` and :func:`longest_prefix_within`.

    ``tokenizer_file`` must be a local ``tokenizers`` file for a BPE model with an end-of-word suffix; other models
    raise ``ValueError``. Null text is treated as empty, special token strings count as one token, and other input
    columns are ignored.
    """
    budgets = dict(budgets or {})
    if any(budget < 0 for budget in budgets.values()):
        raise ValueError("a token budget cannot be negative")
    spec_broadcast = docs.sparkSession.sparkContext.broadcast(
        _read_tokenizer(tokenizer_file)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(spec_broadcast.value)
        for chunk in text_chunks(batches):
            texts = chunk["text"].fill_null("")
            tables = counter.tables(texts.to_pylist())
            columns = {
                "doc_id": chunk["doc_id"],
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": pa.array([table[-1] for table in tables], pa.int64()),
            }
            for name, budget in budgets.items():
                columns[name] = pa.array(
                    [np.flatnonzero(table <= budget)[-1] for table in tables],
                    pa.int64(),
                )
            if keep_table:
                columns["prefix_tokens"] = pa.array(tables, pa.list_(pa.int32()))
            yield pa.record_batch(columns)
        # The caches form a reference cycle with the counter, so run GC to free them before this worker's next task.
        del counter
        gc.collect()

    fields = [
        docs.schema["doc_id"],
        *[StructField(name, LongType()) for name in ("n_bytes", "n_tokens", *budgets)],
    ]
    if keep_table:
        fields.append(StructField("prefix_tokens", ArrayType(IntegerType())))
    return docs.select("doc_id", "text").mapInArrow(count_partition, StructType(fields))


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of the text truncated to ``n_chars`` characters."""
    return prefix_tokens[
        F.least(F.greatest(n_chars, F.lit(0)), F.size(prefix_tokens) - 1).cast("int")
    ]


def longest_prefix_within(prefix_tokens: Column, budget: Column) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens, or null for a negative budget.

    Prefix counts are not monotonic: a complete word can have fewer tokens than its first half.
    """
    return F.array_max(
        F.transform(
            prefix_tokens, lambda n_tokens, n_chars: F.when(n_tokens <= budget, n_chars)
        )
    )


def _read_tokenizer(path: str) -> dict:
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizers = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    is_supported = (
        model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and [step.get("type") for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": PIECE_PATTERN}
    )
    if not is_supported:
        raise ValueError(
            f"{path} is not a byte-level byte-pair encoding with word ends"
        )
    return spec


class _BoundedCache(dict):
    """Memoization cache that computes values on a miss, skips long keys and is cleared when full."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= _CACHE_MAX_WORD_CHARS:
            if len(self) >= _CACHE_MAX_ENTRIES:
                self.clear()
            self[key] = value
        return value


class _TokenizerState(NamedTuple):
    """State after a prefix: total token count, token count of completed pieces, and the current piece and its kind."""

    count: int
    finished: int
    piece: Cell = EMPTY_CELL
    kind: str = _ENDED


class PrefixCounter:
    """Builds prefix token count tables. Words are tokenized independently, so results are cached per distinct word.

    Simple words take a vectorized fast path. Long words, and those with an apostrophe, a combining character or a
    possible special token, fall back to a character-by-character scan.
    """

    def __init__(self, spec: dict):
        self._recurrence = Recurrence(spec["model"])
        self._batch = BatchRecurrence(self._recurrence)
        self._specials = tuple(token["content"] for token in spec["added_tokens"])
        # Use the tokenizer's own Unicode tables to normalise and classify characters.
        empty_model = spec["model"] | {"vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"added_tokens": [], "model": empty_model})
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._normalized = _BoundedCache(tokenizer.normalizer.normalize_str)
        self._characters = _BoundedCache(self._classify)
        # Token count deltas per word: one for the leading space, then one per character.
        self._steps = _BoundedCache(self._read_word)

    def tables(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return one array per text, where element ``i`` is the number of tokens in ``text[:i]``."""
        words_per_text = [text.replace("\n", " ").split(" ") for text in texts]
        unique_words = set().union(*words_per_text)
        if len(self._steps) + len(unique_words) > _CACHE_MAX_ENTRIES:
            self._steps.clear()
        self._read_ordinary(
            [
                word
                for word in unique_words
                if word not in self._steps and len(word) <= _CACHE_MAX_WORD_CHARS
            ]
        )
        deltas_per_text = (
            b"".join(map(self._steps.__getitem__, words)) for words in words_per_text
        )
        return [
            np.cumsum(np.frombuffer(deltas, np.int32), dtype=np.int32)
            for deltas in deltas_per_text
        ]

    def _read_ordinary(self, words: Sequence[str]) -> None:
        """Batch-compute and cache token count deltas for words that contain only context-independent characters."""
        if not words:
            return
        char_ids, code_points = pd.factorize(
            np.frombuffer(" ".join(["", *words]).encode("utf-32-le"), np.uint32)
        )
        is_independent = np.array([self._stands_alone(chr(cp)) for cp in code_points])
        kinds, encodings = zip(
            *[self._characters[self._normalized[chr(cp)][0]] for cp in code_points]
        )
        byte_widths = np.array(list(map(len, encodings)))
        symbol_table = np.array(
            [
                self._batch.numbers[symbol]
                for encoding in encodings
                for symbol in encoding
            ],
            np.int32,
        )
        symbols = symbol_table[
            ranges(
                (np.cumsum(byte_widths) - byte_widths)[char_ids], byte_widths[char_ids]
            )
        ]

        kind_ids = np.array(list(map(_KINDS.index, kinds)), np.int8)[char_ids]
        byte_ends = np.cumsum(byte_widths[char_ids])
        is_start = (kind_ids != np.roll(kind_ids, 1)) | (
            kind_ids == _KINDS.index(_DIGIT)
        )
        in_piece = kind_ids != _KINDS.index(_SPACE)
        counts = np.zeros(len(char_ids), np.int32)
        counts[in_piece] = self._batch.counts(
            symbols, np.roll(byte_ends, 1)[is_start & in_piece]
        )[byte_ends[in_piece] - 1]
        deltas = (counts - np.where(is_start, 0, np.roll(counts, 1))).tobytes()

        word_offsets = np.append(np.flatnonzero(char_ids == 0), len(char_ids))
        is_simple_word = np.logical_and.reduceat(
            is_independent[char_ids], word_offsets[:-1]
        )
        deltas_per_word = (
            deltas[start:end]
            for start, end in pairwise((counts.itemsize * word_offsets).tolist())
        )
        self._steps.update(
            compress(zip(words, deltas_per_word, strict=True), is_simple_word.tolist())
        )

    def _stands_alone(self, char: str) -> bool:
        """Return whether ``char`` normalises to one character and is pre-tokenized independently of its context."""
        may_combine = (
            unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn")
            or ord(char) in _HANGUL_JAMO
        )
        is_prefix = char in _CONTRACTION_PREFIXES or any(
            token[0] == char for token in self._specials
        )
        return not may_combine and not is_prefix and len(self._normalized[char]) == 1

    def _read_word(self, word: str) -> bytes:
        counts, cluster = [0], ""
        state = committed_state = _TokenizerState(0, 0)
        for end, char in enumerate(word, start=1):
            if word.endswith(self._specials, 0, end):
                # A special token counts as regular text until it is fully matched.
                count = (
                    counts[
                        end
                        - max(
                            len(token)
                            for token in self._specials
                            if word.endswith(token, 0, end)
                        )
                    ]
                    + 1
                )
                committed_state = _TokenizerState(count, count)
                cluster = ""
            elif self._combines(cluster, char):
                cluster += char
            else:
                committed_state, cluster = state, char
            state = reduce(self._step, self._normalized[cluster], committed_state)
            counts.append(state.count)
        return array("i", map(operator.sub, counts, [0, *counts])).tobytes()

    def _combines(self, cluster: str, char: str) -> bool:
        """Return whether ``char`` must be normalised together with the preceding cluster."""
        if unicodedata.combining(unicodedata.normalize("NFD", char)[0]):
            return True
        return (
            self._normalized[cluster + char]
            != self._normalized[cluster] + self._normalized[char]
        )

    def _step(self, state: _TokenizerState, char: str) -> _TokenizerState:
        """Advance the ``PIECE_PATTERN`` state by one normalised character. Each contraction prefix is its own kind."""
        count, finished_count, piece, kind = state
        new_kind, symbols = self._characters[char]
        if new_kind == _SPACE:
            return _TokenizerState(count, count)
        if kind in _CONTRACTION_PREFIXES:
            candidate = kind + char
            kind = self._characters[kind[-1]][0]
            if candidate in CONTRACTIONS:
                # After a two-character prefix, the apostrophe was already counted as a separate piece; subtract it.
                count = (
                    finished_count
                    - (kind == _LETTER)
                    + self._recurrence.extend(EMPTY_CELL, candidate)[1]
                )
                return _TokenizerState(count, count)
            new_kind = candidate if candidate in _CONTRACTION_PREFIXES else new_kind
        if new_kind != kind or kind == _DIGIT:
            finished_count = count
            piece = EMPTY_CELL
            kind = char if char in _CONTRACTION_PREFIXES else new_kind
        piece, n_tokens = self._recurrence.extend(piece, symbols)
        return _TokenizerState(finished_count + n_tokens, finished_count, piece, kind)

    def _classify(self, char: str) -> tuple[str, str]:
        """Return a character's kind and its byte-level vocabulary symbols."""
        pieces = self._split(char)
        if not pieces:
            return _SPACE, ""
        if len(self._split("a" + char)) == 1:
            return _LETTER, pieces[0][0]
        return _SYMBOL if len(self._split("!" + char)) == 1 else _DIGIT, pieces[0][0]
