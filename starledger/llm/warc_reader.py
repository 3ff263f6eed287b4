"""Read WARC archives in parallel byte ranges, verifying every record boundary.

A task that starts in the middle of a file cannot distinguish a real record from one embedded in a
payload. Each task therefore first emits candidates: offsets that look like the start of a record,
each pointing to its successor. A candidate is valid only if it is reachable from offset 0.

Reachability is computed by pointer jumping in two steps. Each task first advances its own
candidates to the first offset beyond its range. Spark then doubles those pointers across ranges,
using a number of joins that is logarithmic in the ranges per file. This leaves one verified entry
offset per range, from which a task reads sequentially. Payloads are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.batches import BatchColumns, map_batches
from starledger.llm.frames import Workspace, join_stored_lookup, store_result
from starledger.llm.warc_records import WarcArchive, open_archive
from starledger.session import compute_task_count
from starledger.sources.files import list_files

_RECORD_SCHEMA = "path string, offset long, fields map<string,string>, http_head string, payload binary, damaged boolean"
_RANGES_PER_TASK = 8


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = 8 * 2**20
) -> DataFrame:
    """Read the records of all archives under a path, either uncompressed or gzipped per record.

    Each row has the file's ``path``, the record's ``offset``, its header ``fields`` keyed by
    lowercase name, its ``http_head`` and its ``payload``. If a file's record chain breaks, one row
    with ``damaged`` set reports the offset; later records cannot be verified and are not
    returned. Empty files and directories produce no rows. Tasks open the files through PyArrow,
    which supports shared mounts, HDFS, S3, GCS and Azure.
    """
    files = list_files(spark, path).filter(F.col("length") > 0)
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = files.select("path", "length", starts.alias("start")).select(
        "path", "start", F.least(F.col("start") + range_bytes, "length").alias("end")
    )
    range_count, max_start = ranges.agg(F.count("*"), F.max("start")).first()
    num_tasks = compute_task_count(spark, range_count, _RANGES_PER_TASK)
    with Workspace() as workspace:
        candidates = map_batches(
            ranges.repartition(num_tasks),
            _scan_ranges,
            "path string, offset long, jump long, end long",
        )
        entries = _find_reachable_ranges(
            workspace.store(candidates, "warc-candidates"),
            (max_start or 0) // range_bytes,
            workspace,
        )
        entries = store_result(entries, "warc-entries")
    return map_batches(entries.repartition(num_tasks), _read_ranges, _RECORD_SCHEMA)


def describe_payloads(records: DataFrame) -> DataFrame:
    """Return each undamaged record's ``fields``, ``payload_bytes`` and hex SHA-1 ``payload_digest``.

    A revisit record gets the size and digest of the record it refers to, and that record's fields
    as ``original_fields``. All three are null if the referenced record is not in the input.
    """
    payload_stats = store_result(
        records.filter(~F.col("damaged")).select(
            "path",
            "offset",
            "fields",
            F.struct(
                F.length("payload").cast("long").alias("payload_bytes"),
                F.sha1("payload").alias("payload_digest"),
            ).alias("measures"),
            F.when(
                F.col("fields")["warc-type"] == "revisit",
                F.col("fields")["warc-refers-to"],
            ).alias("target"),
        ),
        "warc-payloads",
    )
    originals = (
        payload_stats.select(
            F.col("fields")["warc-record-id"].alias("target"),
            F.struct("fields", "measures").alias("original"),
        )
        .join(payload_stats.select("target").distinct(), "target", "left_semi")
        .groupBy("target")
        .agg(F.first("original").alias("original"))
    )
    resolved = join_stored_lookup(
        payload_stats,
        store_result(originals, "warc-originals"),
        "target",
        "left",
        ["path", "offset"],
    )
    is_revisit = F.col("fields")["warc-type"] == "revisit"
    return resolved.withColumn(
        "measures",
        F.when(is_revisit, F.col("original.measures")).otherwise(F.col("measures")),
    ).select("fields", "measures.*", F.col("original.fields").alias("original_fields"))


def _scan_ranges(ranges: pa.RecordBatch) -> Iterator[BatchColumns]:
    """Yield each range's candidates with the offset at which their chain exits the range or breaks."""
    for path, start, end in zip(*ranges.to_pydict().values()):
        with open_archive(path) as archive:
            successors = dict(archive.candidates(start, end))
        offsets = np.fromiter(successors, np.int64)
        next_offsets = np.fromiter(successors.values(), np.int64)
        pointers = np.where(
            np.isin(next_offsets, offsets),
            np.searchsorted(offsets, next_offsets),
            np.arange(len(next_offsets)),
        )
        for _ in range(len(pointers).bit_length()):
            pointers = pointers[pointers]
        yield [path] * len(offsets), offsets, next_offsets[pointers], [end] * len(
            offsets
        )
        if start == 0:
            # Sentinel root node: an empty range before the file that points to offset 0.
            yield [path], [-1], [0], [-1]


def _find_reachable_ranges(
    candidates: DataFrame, max_chain_length: int, workspace: Workspace
) -> DataFrame:
    """Return the reachable (path, offset, end) ranges; ``end`` is null where the chain terminates."""
    is_root = F.col("offset") < 0
    jump_targets = candidates.select(
        "path", F.col("jump").alias("offset"), is_root.alias("reached")
    )
    # Only a jump target can be an entry offset, which leaves about one node per range.
    nodes = jump_targets.groupBy("path", "offset").agg(
        F.max("reached").alias("reached")
    )
    nodes = nodes.join(candidates, ["path", "offset"], "left")
    for _ in range(max_chain_length.bit_length() + 1):
        nodes = _jump_pointers(workspace.store(nodes, "warc-pointers"))
    return nodes.filter("reached").select("path", "offset", "end")


def _jump_pointers(nodes: DataFrame) -> DataFrame:
    """Mark the targets of reached nodes as reached, and advance each pointer to its target's target."""
    reached_targets = nodes.filter("reached").select(
        "path", F.col("jump").alias("offset"), F.lit(True).alias("arrived")
    )
    next_hops = nodes.select(
        "path", F.col("offset").alias("jump"), F.col("jump").alias("further")
    )
    return (
        nodes.join(reached_targets, ["path", "offset"], "left")
        .join(next_hops, ["path", "jump"], "left")
        .select(
            "path",
            "offset",
            "end",
            F.col("further").alias("jump"),
            F.coalesce("arrived", "reached").alias("reached"),
        )
    )


def _read_ranges(entries: pa.RecordBatch) -> Iterator[BatchColumns]:
    for path, offset, end in zip(*entries.to_pydict().values()):
        with open_archive(path) as archive:
            rows = [(path, *row) for row in _iter_records(archive, offset, end)]
        if rows:
            yield map(list, zip(*rows))


def _iter_records(
    archive: WarcArchive, offset: int, end: int | None
) -> Iterator[tuple]:
    """Yield the records from a verified offset to the range end, or a ``damaged`` row for a broken chain."""
    if end is None:
        if offset < archive.size:
            yield offset, None, None, None, True
        return
    while offset < end and (record := archive.record_at(offset)):
        yield offset, list(
            record.fields.items()
        ), *record.http_head_and_payload(), False
        offset = record.end
