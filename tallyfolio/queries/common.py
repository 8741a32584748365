"""Shared I/O helpers and default as-of dates for the built-in queries."""

import logging
from datetime import date

from pyspark.sql import SparkSession

from tallyfolio.operators.staging import Staged
from tallyfolio.sources.readers import read_tables
from tallyfolio.sources.schemas import RAW_TABLES
from tallyfolio.storage.scratch import new_folder
from tallyfolio.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Valuation dates before and after pending input is loaded. Fixed so that results never depend on the system clock.
AS_OF = date(2025, 12, 31)
AS_OF_AFTER_LOAD = date(2026, 1, 31)


def read_staged(spark: SparkSession, data_dir: str) -> Staged:
    """Read the raw tables in ``data_dir`` and return the cleaned staging tables."""
    return Staged.from_raw(read_tables(spark, data_dir, RAW_TABLES))


def open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open the warehouse in ``output_dir``, defaulting to a new one under the cluster's shared checkpoint directory."""
    if output_dir is None:
        output_dir = new_folder(spark, "output").path
        log.info("storing output in %s", output_dir)
    return Warehouse(spark, output_dir)
