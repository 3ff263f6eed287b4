"""Remove long substrings that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is sharded by content:
documents are split into passages and partitioned by anchor, which colocates identical windows.
Each shard indexes its passages, streams them through the index, and emits the intervals whose
matching statistic reaches the window length, along with the earliest document containing them.

Passage text is shuffled only for anchors shared by multiple documents, and only once per distinct
passage; the resulting intervals apply to every document containing that passage. To limit skew,
anchors with too many distinct passages are split into individual windows, which are distributed
across all shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.batches import (
    BatchColumns,
    list_array,
    map_text_batches,
    lengths_to_offsets,
    ranges,
    run_starts,
)
from starledger.llm.fm_index import FMIndex
from starledger.llm.frames import (
    KEY_FIELD,
    Workspace,
    join_stored_lookup,
    document_key,
    store_result,
)
from starledger.llm.passages import (
    Passages,
    extract_anchored_passages,
    split_into_windows,
)
from starledger.llm.words import TokenizedBatch

_PASSAGE_SCHEMA = f"{KEY_FIELD}, anchor long, digest long, start long, length long"
_INTERVAL_SCHEMA = (
    "anchor long, digest long, first_word long, end_word long, source_id long"
)


@dataclass(frozen=True)
class SubstringSettings:
    """Substring deduplication settings. ``window`` is the minimum duplicate length in words.

    The other settings affect only performance: ``shard_words`` is the target number of words per
    shard, and anchors with more than ``crowded`` distinct passages are treated as skewed and split
    into individual windows.
    """

    window: int = 50
    shard_words: int = 250_000
    crowded: int = 2000


def remove_duplicate_substrings(
    docs_df: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Windows are matched against the original input, and repeats within a single document are kept.
    Each output row has ``doc_id``, the remaining ``text`` with its whitespace preserved, ``n_words``,
    ``n_removed``, and the ``removed`` word spans (zero-based, end-exclusive).

    Null text has zero words and stays null. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching and keep their text. Other columns are
    ignored, and empty input produces an empty result.
    """
    texts_df = docs_df.select(document_key().alias("key"), "text")
    with Workspace() as workspace:
        shared_passages_df = _find_shared_passages(texts_df, settings, workspace)
        intervals_df = workspace.store(
            _search_shards(texts_df, shared_passages_df, settings, workspace),
            "matched-intervals",
        )
        span = F.struct(
            (F.col("start") + F.col("first_word")), (F.col("start") + F.col("end_word"))
        )
        duplicate_spans_df = (
            shared_passages_df.join(intervals_df, ["anchor", "digest"])
            .filter(F.col("source_id") < F.col("key.id"))
            .groupBy("key")
            .agg(F.collect_set(span).alias("spans"))
        )
        duplicate_spans_df = store_result(duplicate_spans_df, "repeated-spans")
    texts_with_spans_df = join_stored_lookup(
        texts_df, duplicate_spans_df, "key", "left"
    )
    return map_text_batches(
        texts_with_spans_df.select("key.id", "text", "spans"),
        _remove_spans,
        "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>",
    )


def _find_shared_passages(
    texts_df: DataFrame, settings: SubstringSettings, workspace: Workspace
) -> DataFrame:
    """Locate the passages whose anchor also occurs under another document id."""

    def extract_passages(batch: pa.RecordBatch) -> BatchColumns:
        return _with_keys(
            extract_anchored_passages(TokenizedBatch(batch["text"]), settings.window),
            batch,
        )

    def split_passages(batch: pa.RecordBatch) -> BatchColumns:
        return _with_keys(
            split_into_windows(
                TokenizedBatch(batch["text"]),
                settings.window,
                *_flatten_struct_lists(batch["places"]),
            ),
            batch,
        )

    with Workspace() as staging:
        passages_df = staging.store(
            map_text_batches(
                texts_df.filter(F.col("key.id").isNotNull()),
                extract_passages,
                _PASSAGE_SCHEMA,
            ),
            "passages",
        )
        anchors_df = passages_df.groupBy("anchor").agg(
            (F.min("key.id") < F.max("key.id")).alias("shared")
        )
        shared_anchors_df = staging.store(
            anchors_df.filter("shared").select("anchor"), "shared-anchors"
        )
        shared_passages_df = workspace.store(
            join_stored_lookup(
                passages_df, shared_anchors_df, "anchor", "left_semi", spread_by=["key"]
            ),
            "shared-passages",
        )

    passage_counts_df = shared_passages_df.groupBy("anchor").agg(
        F.count_distinct("digest").alias("passages")
    )
    skewed_anchors_df = workspace.store(
        passage_counts_df.filter(F.col("passages") > settings.crowded),
        "crowded-anchors",
    )
    if skewed_anchors_df.isEmpty():
        return shared_passages_df
    skewed_spans_df = (
        shared_passages_df.join(skewed_anchors_df, "anchor", "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "length")).alias("places"))
    )
    skewed_texts_df = join_stored_lookup(
        texts_df, workspace.store(skewed_spans_df, "crowded-places"), "key", "inner"
    )
    rebalanced_df = shared_passages_df.join(
        skewed_anchors_df, "anchor", "left_anti"
    ).unionByName(map_text_batches(skewed_texts_df, split_passages, _PASSAGE_SCHEMA))
    return workspace.store(rebalanced_df, "spread-passages")


def _search_shards(
    texts_df: DataFrame,
    shared_passages_df: DataFrame,
    settings: SubstringSettings,
    workspace: Workspace,
) -> DataFrame:
    """Fetch each distinct passage from the earliest document containing it, then search each shard for matches."""
    anchor_window = Window.partitionBy("anchor")
    request = F.struct(
        "first.start", "first.length", "anchor", "digest", "indexed", "streamed"
    )
    requests_df = workspace.store(
        shared_passages_df.groupBy("anchor", "digest").agg(
            F.min(F.struct("key", "start", "length")).alias("first"),
            F.max("key.id").alias("last_id"),
        )
        # Index a passage if a later document could duplicate it; stream it if it could duplicate an earlier one.
        .withColumn(
            "indexed", F.col("first.key.id") < F.max("last_id").over(anchor_window)
        )
        .withColumn(
            "streamed", F.col("last_id") > F.min("first.key.id").over(anchor_window)
        )
        .filter(F.col("indexed") | F.col("streamed"))
        .groupBy("first.key")
        .agg(
            F.collect_list(request).alias("requests"),
            F.sum("first.length").alias("words"),
        ),
        "passage-requests",
    )
    num_shards = math.ceil(
        (requests_df.agg(F.sum("words")).first()[0] or 1) / settings.shard_words
    )
    passages_df = map_text_batches(
        join_stored_lookup(texts_df, requests_df, "key", "inner").select(
            "key.id", "text", "requests"
        ),
        _extract_passage_text,
        "owner long, text string, anchor long, digest long, indexed boolean, streamed boolean",
    )
    return (
        passages_df.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_matching_intervals(shard, settings.window),
            _INTERVAL_SCHEMA,
        )
    )


def _extract_passage_text(batch: pa.RecordBatch) -> BatchColumns:
    words = TokenizedBatch(batch["text"])
    row_indices, starts, lengths, *metadata = _flatten_struct_lists(batch["requests"])
    passages = words.joined(
        ranges(words.offsets[row_indices] + starts, lengths),
        lengths_to_offsets(lengths),
    )
    return batch["id"].take(row_indices), passages, *metadata


def _find_matching_intervals(shard: pa.Table, window_size: int) -> pa.Table:
    """Return the intervals of each streamed passage covered by full-window matches from a single source document."""
    shard = shard.group_by(shard.column_names, use_threads=False).aggregate(
        []
    )  # Drop copies from duplicate input rows.
    words = TokenizedBatch(shard["text"].combine_chunks())
    symbols = words.symbols()

    def filter_passages(flag_col: str) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        mask = shard[flag_col].to_numpy()
        return (
            shard.filter(mask),
            symbols[np.repeat(mask, words.counts)],
            lengths_to_offsets(words.counts[mask]),
        )

    indexed, *index_inputs = filter_passages("indexed")
    index = FMIndex(*index_inputs, indexed["owner"].to_numpy(), window_size)
    streamed, query_symbols, offsets = filter_passages("streamed")
    match_lengths, source_ids = index.matching_statistics(query_symbols, offsets)

    hits = np.flatnonzero(match_lengths == window_size)
    passage_indices = np.searchsorted(offsets, hits, "right") - 1
    run_offsets = run_starts(
        passage_indices, hits - np.arange(len(hits)), source_ids[hits]
    )
    first_word = hits[run_offsets] - offsets[passage_indices[run_offsets]]
    return pa.table(
        {
            "anchor": streamed["anchor"].take(passage_indices[run_offsets]),
            "digest": streamed["digest"].take(passage_indices[run_offsets]),
            "first_word": first_word,
            "end_word": first_word
            + np.diff(run_offsets, append=len(hits))
            + window_size
            - 1,
            "source_id": source_ids[hits[run_offsets]],
        }
    )


def _remove_spans(batch: pa.RecordBatch) -> BatchColumns:
    words = TokenizedBatch(batch["text"])
    row_indices, starts, ends = _flatten_struct_lists(batch["spans"])
    is_duplicate = np.zeros(len(words), bool)
    is_duplicate[ranges(words.offsets[row_indices] + starts, ends - starts)] = True
    removed = np.flatnonzero(is_duplicate)

    row_indices = np.searchsorted(words.offsets, removed, "right") - 1
    run_offsets = run_starts(row_indices, removed - np.arange(len(removed)))
    starts = removed[run_offsets] - words.offsets[row_indices[run_offsets]]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_offsets, append=len(removed))], ["start", "end"]
    )
    return (
        batch["id"],
        pc.if_else(batch["text"].is_valid(), words.without(removed), None),
        words.counts,
        np.bincount(row_indices, minlength=len(batch)),
        list_array(
            spans, np.searchsorted(row_indices[run_offsets], np.arange(len(batch) + 1))
        ),
    )


def _with_keys(passages: Passages, batch: pa.RecordBatch) -> BatchColumns:
    return batch["key"].take(passages.text), *passages[1:]


def _flatten_struct_lists(struct_lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten a list-of-structs column into an array of parent row indices followed by one array per field."""
    row_indices = np.repeat(
        np.arange(len(struct_lists)), struct_lists.value_lengths().fill_null(0)
    )
    return [
        row_indices,
        *(
            field.to_numpy(zero_copy_only=False)
            for field in struct_lists.flatten().flatten()
        ),
    ]
