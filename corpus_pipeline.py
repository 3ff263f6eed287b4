"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Results are
materialized as Parquet, so losing an executor never recomputes an earlier stage. Every stage except the
last preserves its input columns, including any extra ones. Empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starledger.llm.exact_dedup import drop_exact_duplicates
from starledger.llm.frames import Workspace, store_result
from starledger.llm.jaccard_join import drop_near_duplicates
from starledger.llm.language_id import filter_by_language_score, train_language_model
from starledger.llm.mixing import mix_sources
from starledger.llm.queries import encode_and_verify, read_table
from starledger.sources import files

log = logging.getLogger(__name__)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and drop texts that score low for every language.

    Null texts and texts with no letters are dropped. Rows are scored on their text, even if the label is null.
    If there are no labelled rows to train on, the input is returned unchanged.
    """
    model = train_language_model(docs)
    return filter_by_language_score(docs, model) if model.languages else docs


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones. Null counts as a source; sources with no words are dropped."""
    return mix_sources(docs).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as sampled subword IDs (null for null text) and verify that they decode to the original."""
    return encode_and_verify(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("temperature_mix", mix_to_target_weights),
    ("sampled_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with Workspace() as workspace:
        for name, stage in intermediate_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), name)
        return store_result(last_stage(spark, docs, sf_dir), last_name)


def build(
    spark: SparkSession, sf_dir: str, output: str, resume: bool = False
) -> dict[str, str]:
    """Like :func:`run`, but persist each stage's table under ``output`` and return the paths by stage name.

    A stage is added to the manifest once its table is fully written. With ``resume``, completed stages are
    skipped if the input files are unchanged. Every attempt writes to a new directory, and nothing is deleted.
    """
    manifest_path = f"{output}/stages.json"
    job_signature = {
        "documents": files.fingerprint(spark, f"{sf_dir}/documents.parquet"),
        "stages": list(dict(STAGES)),
    }
    manifest = files.read_record(spark, manifest_path)
    stage_dirs = (
        manifest["folders"] if resume and manifest.get("job") == job_signature else {}
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in stage_dirs:
            stage_dirs[name] = f"{name}-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{stage_dirs[name]}")
            files.write_record(
                spark, manifest_path, {"job": job_signature, "folders": stage_dirs}
            )
        docs = spark.read.parquet(f"{output}/{stage_dirs[name]}")
        log.info("%d rows after %s", docs.count(), name)
    return {name: f"{output}/{stage_dir}" for name, stage_dir in stage_dirs.items()}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the tables of all stages")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an earlier run finished",
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    for name, path in build(
        spark, options.input, options.output, options.resume
    ).items():
        print(name, path, sep="\t")


if __name__ == "__main__":
    main()
