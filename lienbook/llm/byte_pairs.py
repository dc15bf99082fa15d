"""Count byte-pair encoding (BPE) tokens for every prefix of a pre-tokenised piece, using dynamic programming.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that the pair is the
encoding of its own text. The last token of a prefix is therefore the unique suffix in the vocabulary that is compatible
with the last token of the remaining prefix, and ``count[i] = count[i - len(token)] + 1``. The last byte of a piece
carries the end-of-word suffix, so the recurrence is solved twice per byte: with and without that suffix.
"""

import math

import numpy as np
import pandas as pd

# A DP table cell for one prefix: (parent cell for the prefix one byte shorter, symbol of the last byte, last token of
# the prefix's encoding, token count).
Cell = tuple["Cell | None", str, str, int]
EMPTY_CELL: Cell = (None, "", "", 0)


class Recurrence:
    """Incremental token counter for a piece of any length. ``model`` is the model section of a ``tokenizers`` file."""

    def __init__(self, model: dict):
        merges = (
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        )
        self.word_end = model["end_of_word_suffix"]
        self.ranks = {merge: rank for rank, merge in enumerate(merges)}
        # Map each token to the (rank, left, right) of the merge that produces it. Single bytes rank before all merges.
        self.origins = dict.fromkeys(
            model["vocab"].keys() - map("".join, self.ranks), (-1, "", "")
        )
        for (left, right), rank in self.ranks.items():
            if (
                left in self.origins
                and right in self.origins
                and self._stay_apart(left, right, rank)
            ):
                self.origins[left + right] = rank, left, right

    def extend(self, cell: Cell, symbols: str) -> tuple[Cell, int]:
        """Append byte symbols to a prefix. Return the new cell and the token count if the piece ends there."""
        for symbol in symbols:
            cell = cell, symbol, *self._last_token(cell, symbol)
        return cell, self._last_token(cell[0], cell[1] + self.word_end)[1]

    def _last_token(self, prefix_cell: Cell, suffix: str) -> tuple[str, int]:
        """Extend ``suffix`` left to a token compatible with the preceding one. Return it with the token count."""
        while True:
            prefix_cell, symbol, token, count = prefix_cell
            if suffix in self.origins and (
                not token or self._stay_apart(token, suffix)
            ):
                return suffix, count + 1
            suffix = symbol + suffix

    def _stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` applies across the boundary between two tokens.

        Undoes their merges in reverse order to check intermediate tokens too. Equal-rank merges apply left to right.
        """
        while self.ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


class BatchRecurrence:
    """Vectorised :class:`Recurrence` for batches of short pieces. Pieces with a common prefix share DP cells.

    ``numbers`` assigns integer ids to tokens first, then to all other token suffixes.
    """

    def __init__(self, recurrence: Recurrence):
        origins = recurrence.origins
        word_end = recurrence.word_end
        self.numbers = ids = {token: token_id for token_id, token in enumerate(origins)}
        self._tokens = len(origins)
        self._made_at = np.array([rank for rank, _, _ in origins.values()])
        self._first_half = np.array(
            [ids.get(left, 0) for _, left, _ in origins.values()]
        )
        self._second_half = np.array(
            [ids.get(right, 0) for _, _, right in origins.values()]
        )
        self._at_word_end = np.array(
            [ids.get(token + word_end, 0) for token in origins]
        )
        ranks = {
            merge: rank
            for merge, rank in recurrence.ranks.items()
            if merge[0] in origins and merge[1] in origins
        }
        self._merges = pd.Index(
            [ids[left] * self._tokens + ids[right] for left, right in ranks]
        )
        self._never = len(recurrence.ranks) + 1
        self._ranks = np.array([*ranks.values(), self._never])

        suffixes = {
            token[i:]
            for token in origins
            for i in range(len(token.removesuffix(word_end)) - 1)
        }
        ids |= {
            suffix: suffix_id
            for suffix_id, suffix in enumerate(suffixes - origins.keys(), self._tokens)
        }
        self._growths = pd.Index(
            [ids[suffix[1:]] * self._tokens + ids[suffix[0]] for suffix in suffixes]
        )
        self._grown = np.array([ids[suffix] for suffix in suffixes])

    def counts(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the token count at each byte if its piece ended there. ``starts`` holds each piece's offset."""
        # Columns match the fields of Cell. Row 0 is the empty prefix.
        cells = np.zeros((len(symbols) + 1, 4), np.int32)
        num_cells = 1
        counts = np.empty(len(symbols), np.int32)
        positions = starts
        ends = np.append(starts[1:], len(symbols))
        cell_ids = np.zeros(len(starts), np.int64)
        while len(positions):
            codes, steps = pd.factorize(cell_ids * self._tokens + symbols[positions])
            parents, symbol = np.divmod(steps, self._tokens)
            counts[positions] = self._last_tokens(
                cells, parents, self._at_word_end[symbol]
            )[1][codes]
            cells[num_cells : num_cells + len(steps)].T[:] = (
                parents,
                symbol,
                *self._last_tokens(cells, parents, symbol),
            )
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            cell_ids = num_cells + codes[has_next]
            num_cells += len(steps)
        return counts

    def _last_tokens(
        self, cells: np.ndarray, cell_ids: np.ndarray, suffixes: np.ndarray
    ) -> np.ndarray:
        result = np.empty((2, len(cell_ids)), np.int64)
        active_idx = np.arange(len(cell_ids))
        while len(active_idx):
            parents, symbols, tokens, counts = cells.take(cell_ids, axis=0).T
            is_valid = suffixes < self._tokens
            candidates = np.flatnonzero(is_valid & (cell_ids > 0))
            is_valid[candidates] = self._stay_apart(
                tokens[candidates].astype(np.int64), suffixes[candidates]
            )
            result[0, active_idx], result[1, active_idx] = suffixes, counts + 1
            pending = np.flatnonzero(~is_valid)
            suffixes = self._grown[
                self._growths.get_indexer(
                    suffixes[pending] * self._tokens + symbols[pending]
                )
            ]
            active_idx = active_idx[pending]
            cell_ids = parents[pending]
        return result

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes, pairs = pd.factorize(left * self._tokens + right)
        (left, right), rank_limit = np.divmod(pairs, self._tokens), np.full(
            len(pairs), self._never
        )
        result = np.empty(len(pairs), bool)
        active_idx = np.arange(len(pairs))
        while len(active_idx):
            result[active_idx] = valid = (
                self._ranks[self._merges.get_indexer(left * self._tokens + right)]
                >= rank_limit
            )
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            left = np.where(undo_left, self._second_half[left], left)
            right = np.where(undo_left, right, self._first_half[right])
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            pending = np.flatnonzero(valid & (np.maximum(left_rank, right_rank) >= 0))
            active_idx = active_idx[pending]
            left = left[pending]
            right = right[pending]
            rank_limit = rank_limit[pending]
        return result[codes]
