import math
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starledger.llm import queries
from starledger.llm.piece_lattice import PieceLattice
from starledger.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    load_piece_lattice,
)
from starledger.session import create_local_df
from tests.llm.support import documents, sort_rows, table_rows, with_conflicting_columns

SENTENCE = (
    "The international committee is reconsidering its understanding of tokenization."
)
TEXTS = [
    *[
        SENTENCE,
        None,
        "",
        " ",
        "  two  spaces ",
        "tab\tline\r\n",
        "a▁b ▁",
        "<s> <0x41> <unk>",
        "\0",
    ],
    *["naïve 東京 😀 \U0010ffff", "ﬁ Ａ é", "a" * 3000, " " * 100, SENTENCE * 30_000],
]


@pytest.fixture(scope="module")
def lattice():
    return load_piece_lattice(queries.PIECE_MODEL)


def test_samples_follow_exact_segmentation_distribution():
    weights = {b"a": 0.3, b"b": 0.2, b"ab": 0.1, b"ba": 0.25, b"aba": 0.05, b"bab": 0.1}

    def iter_segmentations(text):
        if not text:
            yield ()
        for piece in filter(text.startswith, weights):
            yield from (
                (piece, *rest) for rest in iter_segmentations(text[len(piece) :])
            )

    pieces = [*weights, *(bytes([value]) for value in range(256))]
    toy_lattice = PieceLattice(
        pieces,
        dict(enumerate(np.log(list(weights.values())))),
        range(len(weights), len(pieces)),
    )
    text, num_samples = b"ababbab", 40_000
    data = np.frombuffer(text * num_samples, np.uint8)
    seeds = np.arange(num_samples, dtype=np.uint64)
    ids, offsets = toy_lattice.sample(
        data, np.arange(num_samples + 1) * len(text), seeds
    )
    observed_counts = Counter(
        tuple(pieces[piece_id] for piece_id in row)
        for row in np.split(ids, offsets[1:-1])
    )
    likelihoods = {
        segmentation: math.prod(map(weights.get, segmentation))
        for segmentation in iter_segmentations(text)
    }
    assert set(observed_counts) == set(likelihoods)
    for segmentation, likelihood in likelihoods.items():
        expected = num_samples * likelihood / sum(likelihoods.values())
        assert abs(observed_counts[segmentation] - expected) < 4 * math.sqrt(expected)


def test_decoding_is_lossless_and_matches_sentencepiece(spark, lattice):
    rows = [*enumerate(TEXTS), (None, SENTENCE), (0, SENTENCE)]
    docs = with_conflicting_columns(documents(spark, rows))
    decoded = table_rows(
        decode_pieces(encode_pieces(docs, lattice), lattice),
        "doc_id",
        "text",
        "piece_ids",
        "key",
    )
    assert [row[:2] for row in decoded] == sort_rows(rows)
    assert {row[3] for row in decoded} == {"my key"}
    assert decoded[1] == decoded[2]
    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )
    for _, text, ids, _ in decoded:
        assert (
            ids is None
            if text is None
            else model.decode(ids) == text and model.unk_id() not in ids
        )


def test_segmentation_depends_only_on_key_and_seed(spark, lattice):
    docs = documents(spark, [(doc_id, SENTENCE) for doc_id in range(40)])
    baseline = table_rows(encode_pieces(docs, lattice))
    assert (
        table_rows(encode_pieces(docs.filter("doc_id >= 20").repartition(4), lattice))
        == baseline[20:]
    )
    assert table_rows(encode_pieces(docs, lattice, seed=1)) != baseline
    assert len({tuple(ids) for _, ids in baseline}) > 10


def test_larger_alpha_produces_fewer_pieces(lattice):
    def count_pieces(model):
        data = np.frombuffer(SENTENCE.encode() * 50, np.uint8)
        return len(
            model.sample(data, np.array([0, len(data)]), np.zeros(1, np.uint64))[0]
        )

    assert count_pieces(
        load_piece_lattice(queries.PIECE_MODEL, alpha=0)
    ) > count_pieces(lattice)


def test_decoding_skips_control_pieces_and_rejects_out_of_vocabulary_ids(
    spark, lattice
):
    def decode(ids):
        return (
            decode_pieces(
                create_local_df(spark, [(ids,)], "piece_ids array<int>"), lattice
            )
            .first()
            .text
        )

    assert decode([1, 2]) == ""
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode([len(lattice)])


def test_empty_table(spark):
    assert queries.encode_and_verify(documents(spark, [])).isEmpty()


def test_query_is_lossless_on_every_document(spark, folder):
    rows = table_rows(queries.sampled_pieces(spark, folder), "lossless", "n_pieces")
    assert len(rows) == queries.read_table(spark, folder, "documents").count()
    assert all(lossless and piece_count for lossless, piece_count in rows)
