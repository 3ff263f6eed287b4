"""Ingest compressed downloads into the raw zone."""

from collections.abc import Mapping

from starledger.sources.json_lines import ingest_compressed
from starledger.sources.warehouse import Warehouse


def land_raw_files(warehouse: Warehouse, download_paths: Mapping[str, str]) -> None:
    """Decompress each dataset's gzip files into its raw-zone folder, overwriting existing data.

    A corrupt download fails the job and leaves the previously landed data intact.
    """
    warehouse.create_zones()
    ingest_compressed(
        warehouse.spark,
        {warehouse.raw_path(name): path for name, path in download_paths.items()},
    )
