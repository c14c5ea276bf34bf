"""Publish the models as persistent catalog views, for sessions that don't have this library."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.build import MODELS, model_views
from orderloom.plans.ingest import create_typed_loader
from orderloom.plans.setup import reset_warehouse
from orderloom.session import get_shuffle_partitions, create_small_df
from orderloom.sources.warehouse import Warehouse
from orderloom.tables import TABLES

MODEL_COUNTS_DDL = "model string, moment string, row_count bigint, null_count bigint"


def publish_models(spark: SparkSession, location: str, database: str) -> None:
    """Create or replace the eight tables and eleven models as views in the catalog `database`.

    The views persist as long as the catalog does, and reflect every later load that uses it.
    """
    Warehouse(spark, location).publish(database, list(TABLES), model_views())


def publish_catalog_views(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the models and report counts from a second session before and after the latest load.

    All typed deliveries except the latest are loaded first. Returns row and null counts per model
    and `moment`. If `database` is omitted, a unique name is generated. A new warehouse is bucketed,
    so neither the later load nor the views need to shuffle stored rows to join on their keys.
    """
    warehouse = Warehouse.at(spark, location)
    database = database or f"orderloom_{uuid.uuid4().hex}"
    if not warehouse.table_names():
        reset_warehouse(spark, warehouse.location, get_shuffle_partitions(spark))
    loader = create_typed_loader(warehouse, folder)
    batches = loader.deliveries.batches(TABLES.values())
    loader.load(batches=batches[:-1])
    publish_models(spark, warehouse.location, database)

    reader_session = spark.newSession()
    reader_session.conf.set(
        "spark.sql.shuffle.partitions", get_shuffle_partitions(spark)
    )
    counts_before = _collect_model_counts(reader_session, database, "before")
    loader.load(batches=batches[-1:])
    return create_small_df(
        spark,
        counts_before + _collect_model_counts(reader_session, database, "after"),
        MODEL_COUNTS_DDL,
    )


def _collect_model_counts(spark: SparkSession, database: str, phase: str) -> list:
    def count_rows_and_nulls(model: str) -> DataFrame:
        df = spark.table(f"{database}.{model}")
        null_count_sql = " + ".join(
            f"count_if({column} IS NULL)" for column in df.columns
        )
        return df.selectExpr(f"'{model}'", f"'{phase}'", "count(*)", null_count_sql)

    return [row for model in MODELS for row in count_rows_and_nulls(model).collect()]
