"""Sentiment scoring with a user-supplied ONNX sentence encoder and classifier.

The model directory must contain three files:

``tokenizer.json``
    A tokenizer in the format of the ``tokenizers`` package.
``encoder.onnx``
    Takes ``input_ids`` and, optionally, ``attention_mask`` and ``token_type_ids``. Its first
    output is either one embedding per text or token embeddings, which are then mean-pooled.
``classifier.onnx``
    Takes one embedding per text and returns the negative and positive logits, in that order.

Executors require ``onnxruntime`` and ``tokenizers``; no other module depends on them.
"""

import sys
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path, PurePosixPath

import numpy as np
from pyspark import SparkFiles, cloudpickle
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starledger.operators.sentiment import SentimentModel
from starledger.schemas import TEXT_COLUMN
from starledger.sources import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXTS_PER_CALL = 2_048
_WINDOWS_PER_RUN = 64


class NeuralSentiment(SentimentModel):
    """Scores reviews inside Spark tasks, loading the model once per Python worker.

    As with data paths, a ``file:`` path must be mounted on every executor. For other file systems,
    each executor downloads the directory once; Spark identifies these directories by basename.
    """

    def __init__(self, spark: SparkSession, model_dir: str, max_tokens: int = 256):
        location = files.qualify_path(spark, model_dir)
        if not location.startswith("file:"):
            spark.sparkContext.addFile(location, recursive=True)
        self._spark = spark
        self._location = location
        self._max_tokens = max_tokens
        make_predict_fn = partial(_load_scorer, location, max_tokens)
        self._predict = predict_batch_udf(
            make_predict_fn, return_type=DoubleType(), batch_size=_TEXTS_PER_CALL
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add ``positive_probability``."""
        return reviews.withColumn(
            "positive_probability", self._predict(F.coalesce(TEXT_COLUMN, F.lit("")))
        )

    def fingerprint(self) -> str:
        """Return a fingerprint of the model files and the token window size."""
        return repr((files.fingerprint(self._spark, self._location), self._max_tokens))


def _load_scorer(location: str, max_tokens: int) -> Callable[[np.ndarray], np.ndarray]:
    scheme, _, path = location.partition(":")
    folder = path if scheme == "file" else SparkFiles.get(PurePosixPath(path).name)
    return _Scorer(Path(folder), max_tokens).positive_probability


class _Scorer:
    """Runs inference in a Python worker, single-threaded because each worker has one core."""

    def __init__(self, folder: Path, max_tokens: int):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._encoder, self._classifier = (
            onnxruntime.InferenceSession(
                folder / name, options, ["CPUExecutionProvider"]
            )
            for name in ("encoder.onnx", "classifier.onnx")
        )
        self._tokenizer = Tokenizer.from_file(str(folder / "tokenizer.json"))
        self._pad_id = (self._tokenizer.padding or {}).get("pad_id", 0)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._window_length = max_tokens - self._tokenizer.num_special_tokens_to_add(
            False
        )

    def positive_probability(self, texts: np.ndarray) -> np.ndarray:
        embeddings = self._embed(texts).astype(np.float32)
        logits = self._classifier.run(
            None, {self._classifier.get_inputs()[0].name: embeddings}
        )[0]
        negative_logits, positive_logits = logits.astype(np.float64).T
        return np.exp(positive_logits - np.logaddexp(negative_logits, positive_logits))

    def _embed(self, texts: np.ndarray) -> np.ndarray:
        """Embed each text as the length-weighted mean of its window embeddings."""
        windows = [
            (text_index, ids)
            for text_index, text in enumerate(texts)
            for ids in self._windows(text)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        text_indices, token_ids = zip(*windows)
        embeddings = np.concatenate(
            [
                self._encode(token_ids[start : start + _WINDOWS_PER_RUN])
                for start in range(0, len(windows), _WINDOWS_PER_RUN)
            ]
        )
        lengths = np.array([len(ids) for ids in token_ids])
        weighted_sums = np.zeros((len(texts), embeddings.shape[1]))
        np.add.at(
            weighted_sums,
            list(text_indices),
            np.nan_to_num(embeddings) * lengths[:, None],
        )
        return (
            weighted_sums / np.maximum(np.bincount(text_indices, lengths), 1)[:, None]
        )

    def _windows(self, text: str) -> list[list[int]]:
        """Tokenize the full text into windows of token IDs that fit the encoder's input limit."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._window_length)
        first_window = self._tokenizer.post_process(encoding)
        return [
            first_window.ids,
            *(overflow.ids for overflow in first_window.overflowing),
        ]

    def _encode(self, windows: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.full(mask.shape, self._pad_id, np.int64)
        ids[mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name]
            for spec in self._encoder.get_inputs()
        }
        output = self._encoder.run(None, inputs)[0]
        if output.ndim == 2:
            return output
        return (output * mask[:, :, None]).sum(axis=1) / np.maximum(lengths, 1)[:, None]
