"""Test sentiment scoring with small synthetic ONNX models."""

import math
from pathlib import Path

import numpy as np
import pytest

from starledger.operators.neural_sentiment import NeuralSentiment
from tests.support import texts, collect_values

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

# Two-dimensional token embeddings, which the classifier uses as (negative, positive) logits.
VECTORS = {
    "[PAD]": (99, 0),
    "[UNK]": (0, 0),
    "[CLS]": (0, 1),
    "good": (0, 6),
    "bad": (6, 0),
}


def encode_protobuf_field(field_number: int, value: int | str | bytes) -> bytes:
    """Encode a single protobuf field. Integers must be below 128 and payload lengths below 16,384."""
    if isinstance(value, int):
        return bytes([field_number * 8, value])
    payload = value.encode() if isinstance(value, str) else value
    return (
        bytes([field_number * 8 + 2, len(payload) % 128 + 128, len(payload) // 128])
        + payload
    )


def build_single_node_model(
    operator: str, operands: list[str], inputs: dict[str, int], matrix: np.ndarray
) -> bytes:
    """Build a serialized ONNX model that applies one operator to an input and a constant named ``matrix``."""

    def encode_value_info(name: str, element_type: int) -> bytes:
        return encode_protobuf_field(1, name) + encode_protobuf_field(
            2, encode_protobuf_field(1, encode_protobuf_field(1, element_type))
        )

    node = (
        b"".join(encode_protobuf_field(1, name) for name in operands)
        + encode_protobuf_field(2, "result")
        + encode_protobuf_field(4, operator)
    )
    shape = b"".join(encode_protobuf_field(1, size) for size in matrix.shape)
    initializer = (
        shape
        + encode_protobuf_field(2, 1)
        + encode_protobuf_field(8, "matrix")
        + encode_protobuf_field(9, matrix.astype("<f4").tobytes())
    )
    graph = (
        encode_protobuf_field(1, node)
        + encode_protobuf_field(2, "test")
        + encode_protobuf_field(5, initializer)
        + encode_protobuf_field(12, encode_value_info("result", 1))
    )
    graph += b"".join(
        encode_protobuf_field(11, encode_value_info(*input_spec))
        for input_spec in inputs.items()
    )
    return (
        encode_protobuf_field(1, 8)
        + encode_protobuf_field(7, graph)
        + encode_protobuf_field(8, encode_protobuf_field(2, 17))
    )


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory) -> str:
    model_dir: Path = tmp_path_factory.mktemp("onnx-model")
    vocabulary = {token: token_id for token_id, token in enumerate(VECTORS)}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(vocabulary, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", None, [("[CLS]", 2)]
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(str(model_dir / "tokenizer.json"))
    inputs = {"input_ids": 7, "attention_mask": 7}
    encoder = build_single_node_model(
        "Gather", ["matrix", "input_ids"], inputs, np.array(list(VECTORS.values()))
    )
    (model_dir / "encoder.onnx").write_bytes(encoder)
    (model_dir / "classifier.onnx").write_bytes(
        build_single_node_model("MatMul", ["x", "matrix"], {"x": 1}, np.eye(2))
    )
    return str(model_dir)


def expected_probability(text: str | None, window_size: int) -> float:
    words = (text or "").split()
    tokens = words + ["[CLS]"] * max(math.ceil(len(words) / window_size), 1)
    negative_logit, positive_logit = np.mean(
        [VECTORS.get(token, (0, 0)) for token in tokens], axis=0
    )
    return 1 / (1 + math.exp(negative_logit - positive_logit))


@pytest.mark.parametrize("max_tokens", [4, 256])
def test_scoring_uses_all_token_windows_and_ignores_padding(
    spark, model_folder, max_tokens
):
    review_texts = [
        "good",
        "bad bad good",
        "",
        None,
        "a b c d e f bad",
        "good " * 300 + "bad " * 400,
    ]
    scored_df = NeuralSentiment(spark, model_folder, max_tokens).score(
        texts(spark, *review_texts).coalesce(1)
    )
    expected = [expected_probability(text, max_tokens - 1) for text in review_texts]
    assert collect_values(scored_df, "positive_probability") == pytest.approx(
        expected, abs=1e-5
    )
