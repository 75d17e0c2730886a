"""Validation jobs for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tenantlens.operators.rowsets import union_all
from tenantlens.sources.definitions import find_unreadable_files
from tenantlens.sources.schemas import TABLES
from tenantlens.sources.tenant import Tenant


def check_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw table against its declared schema, then return per-table row counts."""
    tenant = Tenant(spark, data_dir).check(*TABLES)
    return union_all(
        tenant[table].select(
            lit(table).alias("table_name"), count("*").alias("row_count")
        )
        for table in TABLES
    )


def unreadable_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest report and model files that other jobs skip as unreadable, with reasons.

    'no_payload', 'not_base64', 'not_utf8' and 'not_a_json_object' require a new fetch. With
    'too_large', 'too_deep', 'long_key' or 'long_number' the file may be valid, but exceeds the
    limits of Spark's JSON parser.
    """
    return find_unreadable_files(Tenant(spark, data_dir)["item_definitions"])
