"""Flattened views of semantic model catalogs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from tenantlens.operators.joins import lookup


def listing(catalogs: DataFrame, name: str) -> DataFrame:
    """Explode `<name>_list` into one row per entry, with `model_id` and the entry's fields."""
    return catalogs.select("model_id", inline(f"{name}_list"))


def join_columns_to_tables(columns: DataFrame, tables: DataFrame) -> DataFrame:
    """Add `table_name` to model columns, dropping those with no matching table."""
    join_keys = ["model_id", "table_id"]
    joined_df = lookup(
        columns, tables.select(*join_keys, "table_name"), join_keys, "inner"
    )
    return joined_df.select(*columns.columns, "table_name")
