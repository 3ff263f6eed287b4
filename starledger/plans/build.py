"""End-to-end warehouse build."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.sampling import EmptySampleError
from starledger.operators.silver import silver_reviews
from starledger.operators.unions import union_all
from starledger.operators.validation import Admission
from starledger.plans import curated_zone, export
from starledger.plans.enrichment import Enrichment, enrich, invalidate_enrichment
from starledger.plans.processed_zone import load_processed_zone
from starledger.plans.stages import run_stages
from starledger.session import create_local_df
from starledger.sources import files, tables
from starledger.sources.jdbc import Database
from starledger.sources.json_lines import read_metadata
from starledger.sources.tables import Table
from starledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CORE_TABLES = (tables.SILVER, tables.QUARANTINE, tables.BASE, *tables.SUMMARIES)
SAMPLE_TABLES = (tables.ENRICHED, tables.MONTHLY_SENTIMENT)
MONTHLY_PIPELINE_TABLES = (
    tables.SILVER,
    tables.BASE,
    tables.PRODUCT_MONTHLY,
    tables.MONTHLY_STATS,
)


class FailedCheckError(RuntimeError):
    """Raised when the stored tables fail reconciliation or a table export fails."""


def rebuild_warehouse(
    warehouse: Warehouse,
    reviews_path: str,
    products_path: str,
    admission: Admission,
    enrichment: Enrichment | None,
    database: Database | None = None,
    resume: bool = False,
) -> DataFrame:
    """Build, reconcile and optionally export every table from JSON Lines input, and return a table inventory.

    Without ``enrichment``, or with an empty sample, the two sample tables are skipped and any
    previous versions are invalidated. With ``resume``, an interrupted build continues after its last
    completed stage, unless its input files, models or settings have changed.
    """
    products = read_metadata(warehouse.spark, products_path)
    stages = {
        "processed_zone": lambda: load_processed_zone(
            warehouse, reviews_path, admission
        ),
        "base": lambda: curated_zone.store_base(warehouse, products),
        "summaries": lambda: curated_zone.store_summaries(warehouse),
        "enrichment": lambda: _enrich(warehouse, enrichment),
    }
    input_fingerprints = [
        files.fingerprint(warehouse.spark, path)
        for path in (reviews_path, products_path)
    ]
    enrichment_fingerprint = enrichment and enrichment.fingerprint()
    warehouse.create_zones()
    run_stages(
        warehouse,
        stages,
        repr((input_fingerprints, admission, enrichment_fingerprint)),
        resume,
    )

    require_checks_passed(curated_zone.reconcile_warehouse(warehouse), F.col("passed"))
    has_sample = warehouse.has(tables.ENRICHED)
    stored_tables = CORE_TABLES + (SAMPLE_TABLES if has_sample else ())
    if database:
        if not has_sample:
            export.clear_serving_copy(warehouse, database, tables.ENRICHED)
        serving_tables = [
            table for table in export.SERVING_TABLES if table in stored_tables
        ]
        require_checks_passed(
            export.export_tables(warehouse, database, serving_tables),
            F.col("status") == "ok",
        )
    return get_table_inventory(warehouse, stored_tables)


def resume_warehouse(
    warehouse: Warehouse,
    reviews: DataFrame,
    products: DataFrame,
    admission: Admission,
    load_id: str,
) -> DataFrame:
    """Build the tables from typed raw rows through to the monthly statistics, skipping completed stages.

    ``load_id`` identifies the input, such as the date of the dump; a new ID reruns every stage. The
    result has one row per stage, with the action taken and its table's control totals.
    """
    silver, base, monthly, stats = MONTHLY_PIPELINE_TABLES
    stages = {
        silver.name: lambda: warehouse.store(
            silver, silver_reviews(reviews, admission)
        ),
        base.name: lambda: curated_zone.store_base(warehouse, products),
        monthly.name: lambda: curated_zone.store_summary(warehouse, monthly),
        stats.name: lambda: curated_zone.store_summary(warehouse, stats),
    }
    actions = run_stages(warehouse, stages, repr((load_id, admission)), resume=True)
    report = create_local_df(
        warehouse.spark,
        [(stage_no, *action) for stage_no, action in enumerate(actions.items(), 1)],
        "stage_no int, table_name string, action string",
    )
    totals = curated_zone.control_totals(warehouse, MONTHLY_PIPELINE_TABLES)
    return report.join(totals, "table_name").select(
        *report.columns, "row_count", "total_reviews"
    )


def get_table_inventory(warehouse: Warehouse, of: Sequence[Table]) -> DataFrame:
    """Return the zone, row count and non-empty partition count for each registered table in ``of``."""

    def get_table_stats(table: Table) -> DataFrame:
        partition_count = (
            F.count_distinct(F.struct(*table.partition_by))
            if table.partition_by
            else F.lit(0)
        )
        return warehouse.read(table).agg(
            F.lit(table.zone).alias("zone"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            partition_count.cast("bigint").alias("partition_count"),
        )

    return union_all(map(get_table_stats, of))


def require_checks_passed(report: DataFrame, pass_condition: Column) -> DataFrame:
    """Collect a small report and return it, or raise :class:`FailedCheckError` with the failing rows."""
    collected_df = create_local_df(report.sparkSession, report.collect(), report.schema)
    if failures := collected_df.filter(~pass_condition).collect():
        raise FailedCheckError(
            "failed: " + "; ".join(str(row.asDict()) for row in failures)
        )
    return collected_df


def _enrich(warehouse: Warehouse, enrichment: Enrichment | None) -> None:
    invalidate_enrichment(warehouse)
    if enrichment is None:
        return
    try:
        enrich(warehouse, enrichment)
    except EmptySampleError as exc:
        log.warning("enrichment skipped: %s", exc)
