"""The declared schemas of a tenant's raw tables."""

from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DataType, StructType

# The struct fields of each catalog listing. `model_catalogs` has a `<name>_list` column for each.
CATALOG_LISTINGS = {
    "partition": """table_name string, partition_name string, storage_mode string,
        source_query string""",
    "measure": "table_name string, measure_name string, measure_expression string",
    "hierarchy": "table_name string, hierarchy_name string, level_name string, level_ordinal int",
    "relationship": """from_table string, from_column string, to_table string, to_column string,
        is_active boolean""",
    "perspective": """perspective_name string, object_type string, table_name string,
        object_name string""",
    "expression": "expression_name string, expression_text string",
    "fallback": "table_name string, fallback_reason int",
    "datasource": "gateway_id string, datasource_id string, datasource_type string",
    "role": """role_name string, member_list array<string>,
        rule_list array<struct<table_name string, filter_expression string>>""",
    "culture": "culture_name string, linguistic_json string",
    "calculation_item": "table_name string, item_name string, item_expression string",
    "translation": "culture_name string, table_name string, object_name string, caption string",
    "annotation": "table_name string, annotation_name string, annotation_value string",
}

TABLES = {
    "capacities": """capacity_id string, capacity_name string, sku string, region_name string,
        capacity_state string""",
    "workspaces": """workspace_id string, workspace_name string, capacity_id string,
        workspace_type string""",
    "workspace_items": """item_id string, workspace_id string, display_name string,
        item_type string, description string, bound_model_id string""",
    "item_definitions": """item_id string, workspace_id string, file_path string,
        fetched_at timestamp, payload string, payload_type string""",
    "model_tables": """model_id string, table_id bigint, table_name string, is_hidden boolean,
        data_category string, description string""",
    "model_columns": """model_id string, column_id bigint, table_id bigint, explicit_name string,
        column_kind string, data_type string, is_hidden boolean""",
    "model_catalogs": "model_id string, "
    + ", ".join(
        f"{name}_list array<struct<{fields}>>"
        for name, fields in CATALOG_LISTINGS.items()
    ),
    "storage_columns": """model_id string, dimension_name string, attribute_name string,
        column_type string, measure_group_name string, datatype string, isrownumber boolean,
        dictionary_size bigint, dictionary_isresident boolean, dictionary_temperature double,
        dictionary_last_accessed timestamp, column_encoding int""",
    "column_segments": """model_id string, dimension_name string, table_id string,
        column_id string, segment_number bigint, used_size bigint, records_count bigint""",
    "service_responses": """response_id bigint, endpoint string, resource_id string,
        fetched_at timestamp, http_status int, response_body string""",
    "refresh_polls": """refresh_id string, model_id string, refresh_type string,
        started_at timestamp, polled_at timestamp, refresh_status string, received_at timestamp""",
    "job_requests": """request_id bigint, requested_at timestamp, job_name string,
        workspace_id string, model_name string, report_name string, table_name string,
        measure_name string, measure_expression string, perspective_name string,
        add_keys boolean, refresh_type string,
        refresh_objects array<struct<table_name string, partition_name string>>,
        compatibility_level int, lakehouse_id string, source_path string, load_mode string,
        file_text string, capacity_name string, user_email string, role_name string""",
    "rebind_requests": """request_id bigint, requested_at timestamp, workspace_id string,
        report_names array<string>, report_workspace string, model_name string,
        model_workspace string""",
    "model_sessions": """session_id bigint, model_id string, user_name string,
        started_at timestamp, last_command string, last_command_at timestamp""",
}


class SchemaError(ValueError):
    """Raised when stored data does not match the schema that a job requires."""


def require_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed."""
    mismatches = list(_find_schema_mismatches(table, actual, expected))
    if mismatches:
        raise SchemaError("; ".join(mismatches))


def _find_schema_mismatches(
    path: str, actual: DataType, expected: DataType
) -> Iterator[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}"
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    field_path, actual[field.name].dataType, field.dataType
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from _find_schema_mismatches(
            path, actual.elementType, expected.elementType
        )
    elif actual.simpleString() != expected.simpleString():
        yield f"{path} is {actual.simpleString()}, expected {expected.simpleString()}"
