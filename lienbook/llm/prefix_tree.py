"""Prefix-tree similarity join between two bounded slices of ordered sets, run within a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from lienbook.llm.arrays import find_sorted, run_starts


@dataclass(frozen=True)
class OrderedSets:
    """Sets stored as concatenated, ascending token sequences: set ``i`` is ``tokens[offsets[i] : offsets[i + 1]]``.

    ``weights`` holds the number of elements each token represents. ``sizes`` also counts elements that are unique to
    one set and therefore have no token. A pair is emitted only if its first common token is marked ``owned``.
    """

    sizes: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray
    owned: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the set that each token belongs to."""
        return np.repeat(np.arange(len(self.sizes)), np.diff(self.offsets))

    def remaining(self) -> np.ndarray:
        """Return the number of elements that follow each token in its set."""
        cum_weights = np.cumsum(self.weights)
        return cum_weights[self.offsets[1:] - 1][self.owners()] - cum_weights


def find_similar_sets(
    indexed: OrderedSets, probes: OrderedSets, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each indexed set that has matches, with all probes whose Jaccard similarity is at least ``threshold``.

    Sorted lexicographically, the indexed sets form a trie in which each node is a run of sets with a common prefix.
    All probes traverse it together, so their overlap with a prefix is computed once and shared by the whole subtree.
    A probe is dropped when its overlap plus the shorter of the two remaining lengths cannot reach the threshold, and
    a subtree with no candidate probes is pruned.
    """
    vocab, token_ids = np.unique(indexed.tokens, return_inverse=True)
    sequences = [
        token_ids[start:stop].tolist()
        for start, stop in zip(indexed.offsets, indexed.offsets[1:])
    ]
    sorted_set_ids = np.array(sorted(range(len(sequences)), key=sequences.__getitem__))
    lengths = np.diff(indexed.offsets)
    remaining = indexed.remaining()

    # Only probe tokens that occur in the trie can contribute to an overlap.
    in_vocab, probe_token_ids = find_sorted(vocab, probes.tokens)
    probe_ids = probes.owners()[in_vocab]
    membership = np.zeros((len(vocab), len(probes.sizes)), bool)
    membership[probe_token_ids, probe_ids] = True
    probe_keys = probe_ids * len(vocab) + probe_token_ids
    weight_before = np.concatenate([[0], np.cumsum(probes.weights[in_vocab])])
    weight_at_end = weight_before[
        np.searchsorted(probe_ids, np.arange(len(probes.sizes)), "right")
    ]

    def meets_threshold(
        overlap: np.ndarray, probe_sizes: np.ndarray, indexed_size: int
    ) -> np.ndarray:
        return threshold.denominator * overlap >= threshold.numerator * (
            probe_sizes + indexed_size - overlap
        )

    all_probes = np.arange(len(probes.sizes))
    stack = [(sorted_set_ids, 0, all_probes, np.zeros(len(all_probes), np.int64))]
    while stack:
        subtree, depth, candidates, overlap = stack.pop()
        first = sequences[subtree[0]]
        last = sequences[subtree[-1]]
        prefix_len = len(first) if len(subtree) == 1 else depth
        while prefix_len < len(first) and first[prefix_len] == last[prefix_len]:
            prefix_len += 1

        if prefix_len > depth:
            edge = slice(
                indexed.offsets[subtree[0]] + depth,
                indexed.offsets[subtree[0]] + prefix_len,
            )
            edge_hits = membership[token_ids[edge]][:, candidates]
            edge_overlap = indexed.weights[edge] @ edge_hits
            unowned = (
                (overlap == 0)
                & (edge_overlap > 0)
                & ~indexed.owned[edge][edge_hits.argmax(axis=0)]
            )
            overlap = overlap + edge_overlap
            suffix_starts = np.searchsorted(
                probe_keys, candidates * len(vocab) + first[prefix_len - 1], "right"
            )
            max_gain = np.minimum(
                weight_at_end[candidates] - weight_before[suffix_starts],
                remaining[indexed.offsets[subtree] + prefix_len - 1].max(),
            )
            viable = ~unowned & meets_threshold(
                overlap + max_gain,
                probes.sizes[candidates],
                indexed.sizes[subtree].min(),
            )
            candidates, overlap = candidates[viable], overlap[viable]
            if not len(candidates):
                continue

        for set_id in subtree[lengths[subtree] == prefix_len]:
            matches = candidates[
                meets_threshold(
                    overlap, probes.sizes[candidates], indexed.sizes[set_id]
                )
            ]
            if len(matches):
                yield int(set_id), matches
        if len(descendants := subtree[lengths[subtree] > prefix_len]):
            branches = np.split(
                descendants,
                run_starts(token_ids[indexed.offsets[descendants] + prefix_len]),
            )[1:]
            stack += [(branch, prefix_len, candidates, overlap) for branch in branches]
