"""SentencePiece encoding with deterministic per-row sampling, and lossless decoding.

A row's segmentation depends only on its text, its key and the seed, so ids are stable across task
retries and repartitioning. Change the seed to get a new segmentation for each epoch. Texts are not
normalized and out-of-vocabulary characters use byte fallback, so decoding reproduces every text
exactly. The vocabulary is broadcast and no shuffle is needed.
"""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starledger.llm.batches import (
    BatchColumns,
    binary_array,
    list_array,
    lengths_to_offsets,
    utf8_buffer,
    with_batch_columns,
)
from starledger.llm.piece_lattice import PieceLattice

_SPACE_MARK = "▁"
# Larger slices contain more duplicate words, which the forward pass processes only once, but the
# lattice needs up to 100 bytes of memory per byte of text.
_SLICE_BYTES = 2**18


def load_piece_lattice(
    model_name: str, model_dir: str | None = None, alpha: float = 0.5
) -> PieceLattice:
    """Build a lattice from a SentencePiece model file with byte fallback. ``model_dir`` defaults to TOKENIZER_DIR.

    Each piece is weighted by its probability raised to ``alpha``: 0 samples segmentations uniformly,
    and large values approach the best segmentation. BPE models score pieces by merge order rather
    than probability, so their probabilities are derived from rank using Zipf's law.
    """
    model = SentencePieceProcessor(
        model_file=os.path.join(model_dir or os.environ["TOKENIZER_DIR"], model_name)
    )
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{model_name} has no byte fallback, so it cannot encode every text without loss"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]

    pieces = [b""] * len(model)
    for piece_id in normal_ids:
        pieces[piece_id] = (
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
        )
    for value, piece_id in enumerate(byte_ids):
        pieces[piece_id] = bytes([value])

    scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
    if (scores == np.round(scores)).all():
        ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
        scores = -np.log(ranks * (1 / ranks).sum())
    return PieceLattice(pieces, dict(zip(normal_ids, alpha * scores)), byte_ids)


def encode_pieces(
    docs_df: DataFrame,
    lattice: PieceLattice,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``piece_ids``, a segmentation sampled using ``seed`` and the row's ``key_cols``.

    If ``verify`` is set, the ids are decoded in the same pass and a ``lossless`` column records
    whether the result matches the original text.

    Null text produces null ids and empty text an empty array. Null keys are treated like any other
    key, and rows with the same key and text get the same ids. Existing columns with the output
    names are overwritten; other columns and the row count are unchanged.
    """
    broadcast_lattice = docs_df.sparkSession.sparkContext.broadcast(lattice)

    def encode_batch(batch: pa.RecordBatch) -> BatchColumns:
        texts = batch["text"].cast(pa.large_binary())
        ids = _encode(
            texts,
            batch["piece_ids"].to_numpy().view(np.uint64),
            broadcast_lattice.value,
        )
        return (
            [
                ids,
                pc.equal(_decode(ids, broadcast_lattice.value), texts).fill_null(True),
            ]
            if verify
            else [ids]
        )

    # Pass the per-row seed in piece_ids, which is then overwritten with the encoded ids.
    seeded_df = docs_df.withColumn("piece_ids", F.xxhash64(F.lit(seed), *key_cols))
    added_schema = (
        "piece_ids array<int>, lossless boolean" if verify else "piece_ids array<int>"
    )
    return with_batch_columns(
        seeded_df, encode_batch, added_schema, drop=["text"], slice_size=_SLICE_BYTES
    )


def decode_pieces(encoded_df: DataFrame, lattice: PieceLattice) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, overwriting any existing one. Control pieces are skipped.

    A null array produces null text. A null or out-of-vocabulary id within an array raises an error.
    """
    broadcast_lattice = encoded_df.sparkSession.sparkContext.broadcast(lattice)

    def decode_batch(batch: pa.RecordBatch) -> BatchColumns:
        return [_decode(batch["piece_ids"], broadcast_lattice.value)]

    decoded_df = with_batch_columns(
        encoded_df, decode_batch, "text binary", sized_by="piece_ids"
    )
    return decoded_df.withColumn("text", F.col("text").cast("string"))


def _encode(texts: pa.Array, seeds: np.ndarray, lattice: PieceLattice) -> pa.Array:
    data, offsets = utf8_buffer(texts)
    # Prepend a space (SentencePiece's dummy prefix) so the first word is segmented like any other.
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_nonempty)
    return _propagate_nulls(list_array(*lattice.sample(data, offsets, seeds)), texts)


def _decode(id_lists: pa.Array, lattice: PieceLattice) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
    if len(ids) and not 0 <= ids.min() <= ids.max() < len(lattice):
        raise ValueError("piece_ids holds an id that is not in the vocabulary")
    data, offsets = lattice.spell(
        ids, lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    )
    has_prefix = (np.diff(offsets) > 0) & (
        np.append(data, np.uint8(0))[offsets[:-1]] == ord(" ")
    )
    texts = binary_array(
        np.delete(data, offsets[:-1][has_prefix]),
        offsets - lengths_to_offsets(has_prefix),
    )
    return _propagate_nulls(texts, id_lists)


def _propagate_nulls(values: pa.Array, model: pa.Array) -> pa.Array:
    return pc.if_else(model.is_valid(), values, None) if model.null_count else values
