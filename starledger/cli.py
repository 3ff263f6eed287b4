"""The command line: one subcommand per warehouse job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starledger.operators.neural_sentiment import NeuralSentiment
from starledger.operators.sampling import SampleRule
from starledger.operators.sentiment import CONFIDENCE_THRESHOLD, SentimentModel
from starledger.operators.terms import Lexicon
from starledger.operators.topics import TopicSettings
from starledger.operators.trained_sentiment import TrainedSentiment
from starledger.operators.validation import Admission
from starledger.plans import (
    build,
    compaction,
    curated_zone,
    export,
    merge,
    raw_zone,
    relabel,
    replay,
)
from starledger.plans.enrichment import Enrichment, enrich, refresh_enrichment
from starledger.plans.refresh import refresh_curated_zone
from starledger.queries.dataset import Dataset
from starledger.queries.index import get_all_queries
from starledger.sources import jdbc, tables
from starledger.sources.json_lines import read_metadata, read_reviews
from starledger.sources.rewrite import finish_interrupted_rewrite
from starledger.sources.scratch import materialized
from starledger.sources.warehouse import Warehouse
from starledger.streaming import (
    category_daily,
    ingest,
    micro_batches,
    monthly_stats,
    sentiment,
    silver,
)

Options = argparse.Namespace

_MAX_DISPLAY_ROWS = 50
_COMPACTABLE_TABLES = {
    table.name: table
    for table in build.CORE_TABLES + build.SAMPLE_TABLES
    if table.partition_by
}
_SERVING_TABLES_BY_NAME = {table.name: table for table in export.SERVING_TABLES}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check or an export fails."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"starledger {options.command}").getOrCreate()
    try:
        report = options.run(spark, options)
    except build.FailedCheckError as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
    if report is not None:
        report.show(_MAX_DISPLAY_ROWS, truncate=60)
    return 0


def _land(spark: SparkSession, options: Options) -> None:
    """Unpack gzip downloads into the raw zone."""
    downloads = {"reviews": options.reviews, "products": options.products}
    raw_zone.land_raw_files(_warehouse(spark, options), downloads)


def _build(spark: SparkSession, options: Options) -> DataFrame:
    """Build and reconcile the whole warehouse, and export it if a database is configured."""
    warehouse = _warehouse(spark, options)
    has_model = options.models or options.onnx_model or options.trained_model
    enrichment = _build_enrichment(spark, options) if has_model else None
    return build.rebuild_warehouse(
        warehouse,
        options.reviews or warehouse.raw_path("reviews"),
        options.products or warehouse.raw_path("products"),
        _build_admission(options),
        enrichment,
        jdbc.get_configured_database(spark),
        options.resume,
    )


def _enrich(spark: SparkSession, options: Options) -> DataFrame:
    """Run the text analysis alone on a built warehouse, or bring its results up to date."""
    warehouse = _warehouse(spark, options)
    (refresh_enrichment if options.refresh else enrich)(
        warehouse, _build_enrichment(spark, options)
    )
    return build.get_table_inventory(warehouse, build.SAMPLE_TABLES)


def _deliver(spark: SparkSession, options: Options) -> None:
    """Merge later review JSON lines into silver, base and the summaries."""
    warehouse = _warehouse(spark, options)
    admission = _build_admission(options)
    with materialized(read_reviews(spark, options.reviews), "parsed-reviews") as raw:
        admission.log_dropped(raw)
        merge.upsert_silver(
            warehouse,
            admission.check(raw),
            options.name,
            _get_downstream_refresh(warehouse),
        )


def _relabel(spark: SparkSession, options: Options) -> DataFrame:
    """Apply a newer crawl of the catalog to the labels, base and the summaries."""
    warehouse = _warehouse(spark, options)
    report = relabel.refresh_metadata(warehouse, read_metadata(spark, options.products))
    return report.groupBy("action").agg(
        F.count("*").alias("parents"),
        F.sum("reviews_relabelled").alias("reviews_relabelled"),
    )


def _replay(spark: SparkSession, options: Options) -> DataFrame:
    """Release the quarantined reviews that pass at a later date."""
    warehouse = _warehouse(spark, options)
    return replay.replay_quarantine(
        warehouse, options.as_of, _get_downstream_refresh(warehouse)
    )


def _compact(spark: SparkSession, options: Options) -> DataFrame:
    """Fold a table's pending edits into it, and replace its small files with large ones."""
    return compaction.compact(
        _warehouse(spark, options), _COMPACTABLE_TABLES[options.table]
    )


def _recover(spark: SparkSession, options: Options) -> None:
    """Complete a merge, replay or compaction that was interrupted."""
    finish_interrupted_rewrite(_warehouse(spark, options))


def _reconcile(spark: SparkSession, options: Options) -> DataFrame:
    """Check the stored layers against each other."""
    return build.require_checks_passed(
        curated_zone.reconcile_warehouse(_warehouse(spark, options)), F.col("passed")
    )


def _export(spark: SparkSession, options: Options) -> DataFrame:
    """Copy the serving tables to the database named by spark.starledger.jdbc.url."""
    database = jdbc.get_configured_database(spark)
    if database is None:
        raise SystemExit(f"set {jdbc.SETTINGS_PREFIX}url")
    chosen = [_SERVING_TABLES_BY_NAME[name] for name in options.tables]
    outcomes = export.export_tables(
        _warehouse(spark, options), database, chosen, options.mode, options.where
    )
    return build.require_checks_passed(outcomes, F.col("status") == "ok")


def _train(spark: SparkSession, options: Options) -> None:
    """Train a sentiment model on the ratings in silver and store it."""
    TrainedSentiment.fit(_warehouse(spark, options).read(tables.SILVER)).save(
        options.model
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job over the files that land in a folder."""
    warehouse = _warehouse(spark, options)
    if options.job == "ingest":
        lines = micro_batches.read_review_stream(spark, options.source)
        job = ingest.start_ingest(
            warehouse, lines, _build_admission(options), options.interval
        )
    else:
        job = _start_streaming_job(warehouse, options)
    micro_batches.await_all([job])


def _start_streaming_job(warehouse: Warehouse, options: Options) -> StreamingQuery:
    feed = micro_batches.read_feed_stream(warehouse.spark, options.source)
    admission = _build_admission(options)
    interval = options.interval
    if options.job == "silver":
        return silver.start_silver(
            warehouse, feed, admission, interval, _get_downstream_refresh(warehouse)
        )
    if options.job == "monthly-stats":
        return monthly_stats.start_monthly_stats(warehouse, feed, admission, interval)
    if options.job == "category-daily":
        return category_daily.start_category_daily(warehouse, feed, admission, interval)
    model = _load_sentiment_model(warehouse.spark, options)
    return sentiment.start_sentiment(warehouse, feed, admission, model, interval)


def _query(spark: SparkSession, options: Options) -> DataFrame | None:
    """Run a ready-made query over a folder of input tables."""
    if (options.name == "neural_sentiment") != bool(options.onnx_model):
        raise SystemExit(
            "neural_sentiment needs --onnx-model, and no other query takes it"
        )
    extra = [options.onnx_model] if options.onnx_model else []
    result = get_all_queries()[options.name](spark, options.folder, *extra)
    if not options.output:
        return result
    result.write.parquet(options.output)
    return None


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix)


def _get_downstream_refresh(warehouse: Warehouse) -> merge.DownstreamCallback | None:
    return refresh_curated_zone if warehouse.has(tables.BASE) else None


def _build_admission(options: Options) -> Admission:
    return Admission(options.as_of, last_year=options.last_year)


def _build_enrichment(spark: SparkSession, options: Options) -> Enrichment:
    return Enrichment(
        (
            Dataset(spark, options.models).lexicon()
            if options.models
            else Lexicon.english(spark)
        ),
        _load_sentiment_model(spark, options),
        SampleRule(
            tuple(options.years),
            options.ratings and tuple(options.ratings),
            options.min_parent_reviews,
        ),
        TopicSettings(
            topics=options.topics,
            iterations=options.iterations,
            vocabulary_size=options.vocabulary_size,
            min_reviews_per_term=options.min_term_reviews,
        ),
        options.confidence,
    )


def _load_sentiment_model(spark: SparkSession, options: Options) -> SentimentModel:
    if options.onnx_model:
        return NeuralSentiment(spark, options.onnx_model)
    if options.trained_model:
        return TrainedSentiment.load(spark, options.trained_model)
    if options.models:
        return Dataset(spark, options.models).sentiment_model()
    raise SystemExit("give one of --models, --onnx-model and --trained-model")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starledger", description="Build and maintain a review warehouse."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, on_warehouse: bool = True) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        if on_warehouse:
            sub.add_argument("warehouse", help="root folder of the warehouse")
            sub.add_argument(
                "--prefix", default="", help="text to put before the database names"
            )
        return sub

    sub = command(_land)
    sub.add_argument("--reviews", required=True, help="gzip files of review JSON lines")
    sub.add_argument(
        "--products", required=True, help="gzip files of product JSON lines"
    )

    sub = command(_build)
    sub.add_argument("--reviews", help="review JSON lines (default: the landed ones)")
    sub.add_argument("--products", help="product JSON lines (default: the landed ones)")
    sub.add_argument(
        "--resume", action="store_true", help="go on from where the same build stopped"
    )
    _add_admission_options(sub, required=True)
    _add_enrichment_options(sub)

    sub = command(_enrich)
    sub.add_argument(
        "--refresh",
        action="store_true",
        help="keep the topics; score only new and changed reviews",
    )
    _add_enrichment_options(sub)

    sub = command(_deliver)
    sub.add_argument("--reviews", required=True, help="review JSON lines")
    sub.add_argument(
        "--name",
        required=True,
        help="the delivery's name; use the same one to repeat it",
    )
    _add_admission_options(sub, required=True)

    command(_relabel).add_argument(
        "--products", required=True, help="product JSON lines"
    )
    command(_replay).add_argument(
        "--as-of", type=datetime.fromisoformat, required=True, help="a later date"
    )
    command(_compact).add_argument("table", choices=_COMPACTABLE_TABLES)
    command(_recover)
    command(_reconcile)

    sub = command(_export)
    sub.add_argument(
        "--mode",
        choices=get_args(jdbc.SaveMode),
        default="overwrite",
        help="if a table exists",
    )
    sub.add_argument(
        "--tables",
        choices=_SERVING_TABLES_BY_NAME,
        nargs="+",
        default=list(_SERVING_TABLES_BY_NAME),
        help="default: all six",
    )
    sub.add_argument(
        "--where",
        default="true",
        help='export only the rows that meet this, such as "year = 2024"',
    )

    command(_train).add_argument(
        "--model", required=True, help="folder to store the model in"
    )

    sub = command(_stream)
    sub.add_argument(
        "job",
        choices=["ingest", "silver", "monthly-stats", "category-daily", "sentiment"],
    )
    sub.add_argument(
        "--source",
        required=True,
        help="JSON lines for ingest, else Parquet files of the feed",
    )
    sub.add_argument(
        "--interval", help='such as "5 minutes" (default: stop when all files are done)'
    )
    _add_admission_options(sub, required=False)
    _add_model_options(sub)

    sub = command(_query, on_warehouse=False)
    sub.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s"
    )
    sub.add_argument("folder", help="folder of input tables")
    sub.add_argument(
        "--output",
        help="new folder for the whole result (default: show the first rows)",
    )
    sub.add_argument("--onnx-model", help="model folder, for neural_sentiment")
    return parser


def _add_admission_options(sub: argparse.ArgumentParser, required: bool) -> None:
    sub.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        required=required,
        help="quarantine later reviews (UTC)",
    )
    sub.add_argument(
        "--last-year",
        type=int,
        help="drop reviews of later years (default: the next year)",
    )


def _add_enrichment_options(sub: argparse.ArgumentParser) -> None:
    def setting(
        name: str,
        default: object,
        meaning: str,
        kind: type = int,
        count: str | None = None,
    ) -> None:
        sub.add_argument(
            name,
            type=kind,
            nargs=count,
            default=default,
            help=f"{meaning} (default: %(default)s)",
        )

    _add_model_options(sub)
    setting("--years", SampleRule.years, "years to sample", count="+")
    setting("--ratings", SampleRule.ratings, "ratings to sample", float, "+")
    sub.add_argument(
        "--all-ratings",
        dest="ratings",
        action="store_const",
        help="sample every rating",
    )
    setting(
        "--min-parent-reviews",
        SampleRule.min_reviews,
        "sampled reviews that a parent needs",
    )
    setting(
        "--confidence",
        CONFIDENCE_THRESHOLD,
        "probability below which sentiment is neutral",
        float,
    )
    setting("--topics", TopicSettings.topics, "number of topics")
    setting("--iterations", TopicSettings.iterations, "iterations of the topic fit")
    setting(
        "--vocabulary-size",
        TopicSettings.vocabulary_size,
        "most terms in the vocabulary",
    )
    setting(
        "--min-term-reviews",
        TopicSettings.min_reviews_per_term,
        "reviews that a vocabulary term needs",
    )


def _add_model_options(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--models",
        help="folder with the dictionaries, word vectors and classifier weights",
    )
    instead = sub.add_mutually_exclusive_group()
    instead.add_argument(
        "--onnx-model", help="score sentiment with this ONNX model folder instead"
    )
    instead.add_argument(
        "--trained-model", help="score sentiment with this trained model instead"
    )
