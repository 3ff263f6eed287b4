import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starledger.llm.batches import lengths_to_offsets
from starledger.llm.fm_index import FMIndex
from starledger.llm.succinct import RankBitVector, WaveletTree


def passages(alphabet):
    return st.lists(st.text(alphabet, min_size=1, max_size=25), min_size=1, max_size=6)


def flatten_texts(texts):
    return np.array([ord(char) for char in "".join(texts)]), lengths_to_offsets(
        [len(text) for text in texts]
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(passages("abd"), passages("abcdz"), st.integers(1, 8))
def test_matching_statistics_match_brute_force(corpus, queries, depth):
    doc_ids = np.arange(len(corpus))[::-1] + 10
    lengths, sources = FMIndex(
        *flatten_texts(corpus), doc_ids, depth
    ).matching_statistics(*flatten_texts(queries + corpus))
    windows = [
        text[i : i + depth] for text in queries + corpus for i in range(len(text))
    ]
    for window, length, source in zip(windows, lengths, sources, strict=True):
        assert length == max(
            size
            for size in range(len(window) + 1)
            if any(window[:size] in text for text in corpus)
        )
        if length == depth:
            assert source == min(
                doc_id for doc_id, text in zip(doc_ids, corpus) if window in text
            )


def test_bit_vector_rank_includes_end_position():
    bits = np.random.default_rng(0).random(128) < 0.5
    assert (RankBitVector(bits).rank(np.arange(129)) == lengths_to_offsets(bits)).all()
    assert (RankBitVector(bits).get(np.arange(128)) == bits).all()


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    _, sequence, counts = np.unique(
        rng.zipf(1.6, 50_000), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 200)
    positions = rng.integers(0, len(sequence) + 1, (1, 200))
    expected = [
        (sequence[:position] == symbol).sum()
        for symbol, position in zip(symbols, positions[0])
    ]
    assert tree.rank(symbols, positions).tolist() == [expected]
    entropy = -(counts * np.log2(counts / len(sequence))).sum()
    stored_bits = tree.bits.nbytes * 8 / 2  # The other half is the rank directory.
    assert stored_bits < entropy + len(sequence) < len(sequence) * np.log2(len(counts))
