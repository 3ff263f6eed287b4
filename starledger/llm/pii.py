"""Replace PII with format-preserving pseudonyms.

Card and bank account numbers, social security and telephone numbers, IP addresses, dates and
e-mail addresses are validated, then permuted among the valid values of their format using a
secret key. The mapping is one-to-one and deterministic across documents and runs. No lookup
table is stored or shuffled, and reversing the mapping requires the secret.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starledger.llm.batches import BatchColumns, with_batch_columns
from starledger.llm.feistel import FeistelCipher
from starledger.llm.pii_formats import PII_FORMATS

# Every PII format contains a digit or an at sign, and none spans multiple lines.
_PREFILTER_PATTERN = "[0-9@]"
_CANDIDATE_LINE_PATTERN = re.compile(
    rf"^[^\n0-9@]*+{_PREFILTER_PATTERN}.*", re.MULTILINE
)
_OUTPUT_SCHEMA = "text string, pii array<struct<kind: string, start: long, end: long>>"


def pseudonymize(docs_df: DataFrame, secret: bytes) -> DataFrame:
    """Replace PII in ``text``, and record each pseudonym's kind and span in the output text in ``pii``.

    Spans are zero-based, end-exclusive code point offsets. Values that fail format validation are
    left unchanged. A day/month/year date must keep a day above 12 to be parsed the same way, so
    its pseudonym is consistent only with other dates in that format.

    Null and empty texts are unchanged and get an empty list. An existing ``pii`` column is
    overwritten; other columns and the row count are preserved.
    """
    return _rewrite_documents(docs_df, FeistelCipher(secret))


def depseudonymize(docs_df: DataFrame, secret: bytes) -> DataFrame:
    """Reverse :func:`pseudonymize`.

    All values are restored, but leading zeros in dates and letter case in IPv6 addresses may differ.
    """
    return _rewrite_documents(docs_df, FeistelCipher(secret, inverse=True))


def _rewrite_documents(docs_df: DataFrame, cipher: FeistelCipher) -> DataFrame:
    def rewrite_batch(batch: pa.RecordBatch) -> BatchColumns:
        texts = batch["text"]
        is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
            False
        )
        rewritten_texts = []
        spans = [[] for _ in range(len(texts))]
        for row_index in pc.indices_nonzero(is_candidate).to_pylist():
            text, spans[row_index] = _rewrite_text(
                texts[row_index].as_buffer().to_pybytes().decode(errors="replace"),
                cipher,
            )
            rewritten_texts.append(text)
        return (
            pc.replace_with_mask(
                texts, is_candidate, pa.array(rewritten_texts, texts.type)
            ),
            spans,
        )

    return with_batch_columns(docs_df, rewrite_batch, _OUTPUT_SCHEMA)


def _rewrite_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    parts = []
    spans = []
    read_offset = 0
    write_offset = 0
    for line_match in _CANDIDATE_LINE_PATTERN.finditer(text):
        for start, end, kind, pseudonym in sorted(_replacements(line_match[0], cipher)):
            parts += [text[read_offset : line_match.start() + start], pseudonym]
            read_offset = line_match.start() + end
            write_offset = write_offset + len(parts[-2]) + len(pseudonym)
            spans.append((kind, write_offset - len(pseudonym), write_offset))
    return "".join([*parts, text[read_offset:]]), spans


def _replacements(
    line: str, cipher: FeistelCipher
) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, pseudonym) per valid match, masking it so later formats cannot overlap it."""
    for kind, pattern, make_pseudonym in PII_FORMATS:
        parts, read_offset, search_offset = [], 0, 0
        while match := pattern.search(line, search_offset):
            start, end = match.span()
            search_offset = start + 1
            if pseudonym := make_pseudonym(match, cipher):
                parts += [line[read_offset:start], "\0" * (end - start)]
                read_offset = search_offset = end
                yield start, end, kind, pseudonym
        line = "".join([*parts, line[read_offset:]])
