"""Parse lakehouse and table metadata from the latest service responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string, when

from tenantlens.sources.responses import parse_latest_bodies

# Expression template that connects a model to a SQL endpoint, given its host and ID.
SHARED_EXPRESSION = 'let\n\tdatabase = Sql.Database("%s", "%s")\nin\n\tdatabase'

_DETAILS_SCHEMA = """struct<
    displayName: string,
    properties: struct<
        oneLakeTablesPath: string,
        oneLakeFilesPath: string,
        sqlEndpointProperties: struct<
            connectionString: string, id: string, provisioningStatus: string>>>"""
_TABLES_SCHEMA = """struct<data: array<struct<
    name: string, type: string, location: string, format: string>>>"""


def parse_endpoints(responses_df: DataFrame) -> DataFrame:
    """Extract each lakehouse's name, storage paths and SQL endpoint."""
    endpoint_path = "body.properties.sqlEndpointProperties"
    return parse_latest_bodies(responses_df, "lakehouse", _DETAILS_SCHEMA).selectExpr(
        "resource_id AS lakehouse_id",
        "body.displayName AS lakehouse_name",
        "body.properties.oneLakeTablesPath AS tables_path",
        "body.properties.oneLakeFilesPath AS files_path",
        f"{endpoint_path}.connectionString AS sql_endpoint",
        f"{endpoint_path}.id AS sql_endpoint_id",
        f"{endpoint_path}.provisioningStatus AS provisioning_status",
    )


def build_lakehouse_details(responses_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Enrich the output of `parse_endpoints` with the workspace and model connection expression.

    `items_df` must include a `workspace_name` column.
    """
    workspaces_df = items_df.selectExpr(
        "item_id AS lakehouse_id", "workspace_id", "workspace_name"
    )
    connection_expr = when(
        expr("sql_endpoint IS NOT NULL AND sql_endpoint_id IS NOT NULL"),
        format_string(SHARED_EXPRESSION, "sql_endpoint", "sql_endpoint_id"),
    )
    return (
        parse_endpoints(responses_df)
        .join(workspaces_df, "lakehouse_id", "left")
        .select(
            "lakehouse_id",
            "lakehouse_name",
            "workspace_id",
            "workspace_name",
            "tables_path",
            "files_path",
            "sql_endpoint",
            "sql_endpoint_id",
            "provisioning_status",
            connection_expr.alias("shared_expression"),
        )
    )


def parse_table_listings(responses_df: DataFrame) -> DataFrame:
    """Return (lakehouse_id, tables) for every lakehouse with a parseable table listing."""
    return parse_latest_bodies(
        responses_df, "lakehouse_tables", _TABLES_SCHEMA
    ).selectExpr("resource_id AS lakehouse_id", "body.data AS tables")


def tables(responses_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """List every lakehouse table with its type, location and format.

    `items_df` must include a `workspace_name` column. Names are joined before the table arrays
    are exploded.
    """
    names_df = items_df.selectExpr(
        "item_id AS lakehouse_id", "workspace_name", "display_name AS lakehouse_name"
    )
    return (
        parse_table_listings(responses_df)
        .join(names_df, "lakehouse_id", "left")
        .selectExpr(
            *names_df.columns,
            "inline(tables) AS (table_name, table_type, table_location, table_format)",
        )
    )
