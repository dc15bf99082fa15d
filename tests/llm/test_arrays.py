import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lienbook.llm import arrays
from tests.llm.corpus import words

TEXT_FRAGMENTS = st.sampled_from(
    [*"aA é\t\n\x0b\r\x00\x08\x0e\x1c\xa0", "abcdefg", "x" * 47]
)
TEXTS = st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join), min_size=2)


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    hashed = arrays.hash_words(pa.array(texts, pa.string()).slice(1))
    expected = [word for text in texts[1:] for word in words(text)]
    assert hashed.per_row.tolist() == [len(words(text)) for text in texts[1:]]
    assert (
        len(set(zip(expected, hashed.hashes, strict=True)))
        == len(set(expected))
        == len(set(hashed.hashes))
    )


def test_chunk_bounds_cover_each_text_once_and_isolate_oversized_text():
    texts = pa.array(["a", None, "b" * 1000, "c", "d", "e"])
    assert list(arrays.chunk_bounds(texts, 140)) == [(0, 2), (2, 1), (3, 2), (5, 1)]


def test_pack_by_bucket_round_trips_values():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 1000)
    packed = arrays.pack_by_bucket(values % 300, values=values)
    for row, bucket in enumerate(packed["bucket"].to_pylist()):
        assert (
            arrays.decompress_arrays(packed["values"].slice(row, 1)).tolist()
            == values[values % 300 == bucket].tolist()
        )
    assert len(arrays.pack_by_bucket(values[:0], values=values[:0])) == 0
