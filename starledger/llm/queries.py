"""Predefined corpus queries, each applying one operator to a full input table.

The data directory contains ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding)
and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.exact_dedup import find_duplicates
from starledger.llm.frames import store_result
from starledger.llm.jaccard_join import cluster_near_duplicates
from starledger.llm.language_id import identify_language, train_language_model
from starledger.llm.mixing import mix_sources
from starledger.llm.neighbours import build_index, search_index
from starledger.llm.pii import pseudonymize
from starledger.llm.secret_scan import STRONG_RULES, scan_secrets
from starledger.llm.sentence_pieces import encode_pieces, load_piece_lattice
from starledger.llm.substring_dedup import remove_duplicate_substrings
from starledger.llm.warc_reader import describe_payloads, read_warc
from starledger.llm.warc_writer import PAGE_ID_FIELD, write_warc
from starledger.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
PII_SECRET_SETTING = "spark.starledger.pii.secret"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet input table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB SQL reference implementation of the named query."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix with temperature-smoothed source weights, returning one row per draw."""
    sampled_df = mix_sources(read_table(spark, data_dir, "documents"))
    return sampled_df.select(
        "document.doc_id",
        "document.source",
        "weight",
        "exponent",
        "epoch",
        "block",
        "position",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 50+ words; return per-document word counts and a digest of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    deduplicated_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check that it decodes to the original text."""
    return encode_and_verify(read_table(spark, data_dir, "documents"))


def encode_and_verify(docs_df: DataFrame) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and a ``lossless`` round-trip flag."""
    encoded_df = encode_pieces(
        docs_df.select("doc_id", "text"), load_piece_lattice(PIECE_MODEL), verify=True
    )
    piece_count = F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long")
    return encoded_df.select(
        "doc_id", "piece_ids", piece_count.alias("n_pieces"), "lossless"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates."""
    return find_duplicates(read_table(spark, data_dir, "documents"))


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymized, along with the positions of the pseudonyms.

    Set ``spark.starledger.pii.secret`` for consistent pseudonyms across tables. The secret defaults to a
    hash of all the original texts, so the result is deterministic but reversible only with those texts.
    """
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hashes = [
        F.sum(F.xxhash64(F.lit(salt), "text").cast("decimal(20)")) for salt in range(2)
    ]
    secret = spark.conf.get(PII_SECRET_SETTING, None) or " ".join(
        map(str, docs_df.agg(*hashes).first())
    )
    pseudonymized_df = pseudonymize(docs_df, secret.encode())
    return pseudonymized_df.select(
        "doc_id", "text", F.size("pii").cast("long").alias("n_pii"), "pii"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    index_df = store_result(build_index(embeddings_df), "neighbour-index")
    return search_index(index_df, embeddings_df.filter(F.col("vec_id") % 50 == 0), k=5)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record metadata."""

    def extract_page_id(fields_col: str) -> Column:
        return F.col(fields_col)[PAGE_ID_FIELD.lower()].cast("long")

    path = f"{create_scratch_folder(spark, 'warc')}/archives"
    write_warc(read_table(spark, data_dir, "pages"), path, datetime.now(UTC))
    return describe_payloads(read_warc(spark, path)).select(
        extract_page_id("fields").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("fields")["warc-type"].alias("record_type"),
        extract_page_id("original_fields").alias("refers_to"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the strong findings, plus the spans of all findings."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda x: x["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_findings(rule.kind) for rule in STRONG_RULES],
        F.sha2(format_spans(F.filter("findings", lambda x: x["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    model = train_language_model(docs_df.filter(~F.col("held_out")))
    return identify_language(docs_df.drop("lang"), model).drop("text")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))
