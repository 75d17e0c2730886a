"""The catalog listings of all models as tenant-wide tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, explode_outer, inline, lit

from tenantlens.functions.expressions import size_or_zero
from tenantlens.functions.text import whitespace_as_html
from tenantlens.operators.joins import flag_exists
from tenantlens.operators.rowsets import row_counts
from tenantlens.sinks.store import TableStore
from tenantlens.sources.catalog import join_columns_to_tables, listing
from tenantlens.sources.items import ItemSelection
from tenantlens.sources.schemas import CATALOG_LISTINGS
from tenantlens.sources.tenant import Tenant

LISTING_NAMES = ("column", "table", *CATALOG_LISTINGS)


def build_listing(tenant: Tenant | ItemSelection, name: str) -> DataFrame:
    """Build one of the listings in `LISTING_NAMES`, with one row per entry across all models."""
    if name == "table":
        return tenant["model_tables"]
    if name == "column":
        return join_columns_to_tables(tenant["model_columns"], tenant["model_tables"])
    if name in CATALOG_LISTINGS:
        return listing(tenant["model_catalogs"], name)
    raise ValueError(
        f"Unknown listing {name!r}; choose from {', '.join(LISTING_NAMES)}."
    )


def export_catalog(tenant: Tenant, store: TableStore) -> DataFrame:
    """Write every listing and return its stored row count per model.

    `call_failed` distinguishes a listing that could not be fetched from an empty one.
    """
    published = store.publish_all(
        {name: build_listing(tenant, name) for name in LISTING_NAMES}
    )
    stack_rows = [
        f"'{name}', nvl(`{name}`, 0), "
        + (f"{name}_list IS NULL" if name in CATALOG_LISTINGS else "false")
        for name in LISTING_NAMES
    ]
    # Each list is only checked for null, so select its size to keep its entries out of the join.
    list_sizes = tenant["model_catalogs"].selectExpr(
        "model_id",
        *[f"array_size({name}_list) AS {name}_list" for name in CATALOG_LISTINGS],
    )
    return list_sizes.join(
        row_counts(published, "model_id"), "model_id", "left"
    ).selectExpr(
        "model_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (listing, row_count, call_failed)",
    )


def partition_listing(catalogs: DataFrame) -> DataFrame:
    """List every partition with its source query formatted as HTML."""
    html = whitespace_as_html("source_query")
    return (
        listing(catalogs, "partition")
        .withColumn("query_html", html)
        .drop("source_query")
    )


def measure_listing(catalogs: DataFrame, items: DataFrame) -> DataFrame:
    """List every measure as a `name : expression` line, with its expression formatted as HTML."""
    model_names = items.selectExpr("item_id AS model_id", "display_name AS model_name")
    return (
        catalogs.join(model_names, "model_id", "left")
        .select("model_id", "model_name", inline("measure_list"))
        .withColumns(
            {
                "listing_line": concat(
                    "measure_name", lit(" : "), "measure_expression"
                ),
                "expression_html": whitespace_as_html("measure_expression"),
            }
        )
        .drop("measure_expression")
    )


def role_members(catalogs: DataFrame) -> DataFrame:
    """List the members of every security role. A role with no members still gets one row."""
    return (
        listing(catalogs, "role")
        .withColumn("member_count", size_or_zero("member_list"))
        .withColumn("member_name", explode_outer("member_list"))
        .select("model_id", "role_name", "member_name", "member_count")
    )


def security_rules(catalogs: DataFrame) -> DataFrame:
    """List each role's row filters: (model_id, role_name, table_name, filter_expression)."""
    return listing(catalogs, "role").select(
        "model_id", "role_name", inline("rule_list")
    )


def check_security_rules(catalogs: DataFrame, tables: DataFrame) -> DataFrame:
    """Add a `table_exists` flag to `security_rules`. A rule on a missing table has no effect."""
    rules = security_rules(catalogs)
    flagged = flag_exists(rules, tables, ["model_id", "table_name"], "table_exists")
    return flagged.select(*rules.columns, "table_exists")
