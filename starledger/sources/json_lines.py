"""JSON Lines readers and ingestion for the review and product datasets."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import schemas
from starledger.functions.json import parse_json_struct
from starledger.session import run_concurrently
from starledger.sources.files import ManagedFolder
from starledger.sources.scratch import shared_root

LINES_PER_LANDED_FILE = 2_000_000


def parse_lines(
    lines_df: DataFrame, schema: schemas.Schema, column: str = "value"
) -> DataFrame:
    """Parse batch or streaming JSON lines into typed rows without failing on malformed input.

    Blank lines are dropped and malformed lines produce an all-null row. Missing or mistyped fields
    become null, unknown fields are ignored, and non-string values in string fields become JSON text.
    """
    record = parse_json_struct(F.col(column), schemas.to_ddl(schema))
    # The inline generator blocks predicate pushdown, which would re-parse the JSON for each filter.
    return lines_df.filter(F.col(column).rlike(r"\S")).select(F.inline(F.array(record)))


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files using the 10-field review schema."""
    return parse_lines(spark.read.text(path), schemas.REVIEW)


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files using the 14-field product schema."""
    return parse_lines(spark.read.text(path), schemas.PRODUCT)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read compressed text files, failing on corrupt or missing files regardless of session config."""
    return spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False).text(
        path
    )


def ingest_compressed(spark: SparkSession, sources: Mapping[str, str]) -> None:
    """Overwrite each target directory with the decompressed lines of its source archives.

    Gzip is not splittable, so each archive is read only once and staged as splittable files. The
    targets are then overwritten from staging in parallel, only after all archives have been read
    successfully.
    """
    staging_folder = ManagedFolder(spark, shared_root(spark), "unpacked")
    staging_paths = {
        target: f"{staging_folder.path}/{index}" for index, target in enumerate(sources)
    }

    def decompress_to_staging(target: str) -> None:
        read_archives(spark, sources[target]).write.parquet(staging_paths[target])

    def write_target(target: str) -> None:
        writer = (
            spark.read.schema("value string")
            .parquet(staging_paths[target])
            .write.mode("overwrite")
        )
        writer.option("maxRecordsPerFile", LINES_PER_LANDED_FILE).text(
            target, compression="none"
        )

    try:
        for step in (decompress_to_staging, write_target):
            run_concurrently(spark, *(partial(step, target) for target in sources))
    finally:
        staging_folder.remove()
