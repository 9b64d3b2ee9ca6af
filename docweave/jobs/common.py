"""Inputs shared by the jobs: eligible listing, per-name winners, run plan."""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from docweave import config
from docweave.operators import discover
from docweave.plans.ingest import RunInputs, plan_run
from docweave.plans.store import TABLE_SCHEMAS, Store
from docweave.sources.files import list_files
from docweave.sources.tables import Tables

# Clock of the jobs that stamp rows: one fixed instant per run, so results
# are reproducible.  Deployments pass the real run time instead.
RUN_CLOCK = config.DEFAULT_NOW

# Tables that runs append to.
DATA_TABLES = ("catalog", "parsed", "image_vectors", "corpus")


def eligible(t: Tables, settings: config.Settings = config.DEFAULT) -> DataFrame:
    return discover.filter_eligible_files(list_files(t.uploads), settings.page_match, settings)


def winners(t: Tables, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """One eligible upload per name (smallest path): ``file_name, path, file_size, n_paths``."""
    return discover.distinct_documents(eligible(t, settings))


def empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], TABLE_SCHEMAS[table])


def first_run_inputs(spark: SparkSession, t: Tables) -> RunInputs:
    """Inputs of a run over the tables with empty prior data tables."""
    return RunInputs(listing=t.uploads, layouts=t.layouts, ocr=t.ocr_results, ledger=t.ingest_log,
                     **{name: empty(spark, name) for name in DATA_TABLES})


def stored_inputs(base: RunInputs, store: Store) -> RunInputs:
    """``base`` with what earlier runs committed to ``store``: its data tables and, if any, its ledger."""
    rows = store.ledger_rows()
    return replace(base, ledger=base.ledger if rows is None else rows,
                   **{name: store.read(name) for name in DATA_TABLES})


def first_run_plan(spark: SparkSession, root: str, now: _dt.datetime = RUN_CLOCK, store: Store | None = None):
    """The plan of a run over the tables, after what ``store`` holds already if it is given."""
    inputs = first_run_inputs(spark, Tables(spark, root))
    return plan_run(inputs if store is None else stored_inputs(inputs, store), now)
