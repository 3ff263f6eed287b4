"""Write web pages as WARC 1.1 archives with deduplicated payloads."""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.batches import configure_arrow_tasks
from starledger.llm.frames import Workspace, join_stored_lookup
from starledger.llm.warc_records import resolve_filesystem
from starledger.sources import files

PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
_GZIP_LEVEL = 6


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    compress: bool = False,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory, one file per task.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages that share a payload of at
    least ``min_revisit_bytes``, the one with the largest ID is a ``response`` and the others are
    ``revisit`` records that refer to it. With ``compress``, the output is ``.warc.gz`` files in which
    each record is a separate gzip member. Only one successful attempt per task is committed,
    so a failed or retried task leaves no partial archive.

    Rows that tie for the largest ID are all responses. A null ID sorts lowest and is omitted
    from the header; a null URL is written as ``about:blank``. Other columns are ignored, and
    an empty input produces an archive with no records.
    """
    payload = F.coalesce("html", F.lit(""))
    captures = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    ).withColumn("capture", F.struct("page_id", _record_id().alias("record_id")))
    originals = (
        captures.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    with Workspace() as workspace:
        resolved = join_stored_lookup(
            captures,
            workspace.store(originals, "originals"),
            "digest",
            "left",
            spread_by=["capture"],
        )
        record = _format_record(captured_at)
        if compress:
            _write_gzip_members(
                resolved.select(F.concat(record, F.lit(2 * _LINE_END)).alias("record")),
                path,
            )
        else:
            resolved.select(record).write.text(
                path, compression="none", lineSep=2 * _LINE_END
            )


def _write_gzip_members(records: DataFrame, path: str) -> None:
    """Write each record as a separate gzip member, since Spark's whole-file gzip output is not splittable."""
    spark = records.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    configure_arrow_tasks(spark)
    staging = files.ManagedFolder(spark, path, "_attempts")
    staging_path = files.qualify_path(spark, staging.path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id = uuid4().hex
        file_system, attempt_dir = resolve_filesystem(f"{staging_path}/{attempt_id}")
        file_system.create_dir(attempt_dir)
        with file_system.open_output_stream(
            f"{attempt_dir}/{attempt_id}.warc.gz", compression=None
        ) as file:
            for batch in batches:
                members = (
                    gzip.compress(record.as_buffer(), _GZIP_LEVEL, mtime=0)
                    for record in batch["record"]
                )
                file.write(b"".join(members))
        yield pa.record_batch({"attempt": [attempt_id]})

    try:
        for (successful_attempt_id,) in records.mapInArrow(
            write_partition, "attempt string"
        ).collect():
            files.publish_files(spark, f"{staging_path}/{successful_attempt_id}", path)
    finally:
        staging.remove()
    files.write_bytes(spark, f"{path}/_SUCCESS", b"")


def _record_id() -> Column:
    """Build a deterministic name-based UUID, so a retried task writes the ID that revisits refer to."""
    name_hash = F.md5(F.concat_ws(" ", "digest", "page_id", "url"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(captured_at: datetime) -> Column:
    is_revisit = F.col("copies").isNotNull() & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("capture.record_id"),
            "WARC-Date": F.lit(
                captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
            ),
            "WARC-Target-URI": _percent_encode_whitespace(F.col("url")),
            PAGE_ID_FIELD: F.col("page_id"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header) + F.octet_length(body),
        },
    )
    return F.concat(warc_header, http_header, body)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including the terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def _percent_encode_whitespace(url: Column) -> Column:
    """Percent-encode whitespace so that a URL cannot terminate its header line."""
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url
