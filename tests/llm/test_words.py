import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.llm.batches import slice_batch
from starledger.llm.shingles import shingle_sets
from starledger.llm.words import TokenizedBatch
from tests.llm.support import get_shingles, split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("aaaabAé\0\x1c\xa0😀 \t\n\x0b\x0c\r", max_size=60),
    min_size=1,
    max_size=6,
)
examples = settings(deadline=None, database=None, derandomize=True)


@examples
@given(TEXTS)
def test_hashes_and_symbols_map_one_to_one_to_words(texts):
    words = TokenizedBatch(pa.array([""] + texts, pa.string())[1:])
    expected = [split_on_whitespace(text) for text in texts]
    assert words.joined(np.arange(len(words)), words.offsets).to_pylist() == [
        " ".join(row) for row in expected
    ]
    all_words = sum(expected, [])
    for codes in (words.hashes(), words.symbols()):
        assert len(set(zip(all_words, codes))) == len(set(all_words)) == len(set(codes))


@examples
@given(TEXTS)
def test_word_removal_preserves_remaining_words(texts):
    words = TokenizedBatch(pa.array(texts, pa.string()))
    assert words.without(np.arange(0)).to_pylist() == [text or "" for text in texts]
    filtered_texts = words.without(np.arange(0, len(words), 2)).to_pylist()
    for text, filtered_text, offset in zip(texts, filtered_texts, words.offsets):
        assert (
            split_on_whitespace(filtered_text)
            == split_on_whitespace(text)[1 - offset % 2 :: 2]
        )


@examples
@given(TEXTS)
def test_hashed_shingles_preserve_intersection_sizes(texts):
    hashed = [
        set(shingles) for shingles in shingle_sets(pa.array(texts, pa.string()), 3)
    ]
    unhashed = [get_shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_long_word_hashes_depend_on_byte_order_and_suffix():
    texts = [
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
        "y" * 999,
        "y" * 998 + "z",
    ]
    assert len(set(TokenizedBatch(pa.array(texts)).hashes())) == 4


def test_slice_batch_does_not_split_or_drop_rows():
    batch = pa.record_batch({"text": ["aaa", None, "b" * 20, "c", "dd", "eeeee"]})
    slices = [
        batch_slice["text"].to_pylist() for batch_slice in slice_batch(batch, limit=5)
    ]
    assert slices == [["aaa", None, "b" * 20], ["c", "dd"], ["eeeee"]]
