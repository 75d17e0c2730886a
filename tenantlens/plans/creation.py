"""Plans for creating semantic models, blank or from a model file, and setting their credentials."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, min_by, struct

from tenantlens.functions.encoding import encode_payload
from tenantlens.functions.expressions import first_matching_label
from tenantlens.functions.json_text import json_object, serialize_json, with_parsed_json
from tenantlens.operators.joins import flag_exists, lookup
from tenantlens.operators.latest import latest_per_key
from tenantlens.plans.outbox import if_accepted
from tenantlens.sources.requests import REQUEST_ORDER
from tenantlens.workspaces.connections import gateway_datasources

# Constants for the service's model creation and credential API calls.
SETTINGS_TEXT = '{"version": "1.0", "settings": {}}'
DEFINITION_PARTS = {
    "model.bim": "bim_payload",
    "definition.pbidataset": "settings_payload",
}
DEFAULT_COMPATIBILITY_LEVEL = 1604
BLANK_MODEL = {"culture": "en-US", "defaultPowerBIDataSourceVersion": "powerBI_V3"}
CREDENTIAL_SETTINGS = {
    "encryptedConnection": "Encrypted",
    "encryptionAlgorithm": "None",
    "privacyLevel": "Organizational",
}

_TARGET_ERROR_CONDITIONS = {
    "missing_name": "model_name IS NULL OR model_name = ''",
    "missing_workspace": "NOT workspace_known",
}


def build_creation_plan(requests: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Validate each submitted model file and encode it into a create-model request body."""
    flagged_df = flag_exists(requests, workspaces, ["workspace_id"], "workspace_known")
    status = first_matching_label(
        {**_TARGET_ERROR_CONDITIONS, "bad_file": "model_file IS NULL"}, "ok"
    )
    parts = [
        json_object(path=path, payload=col(payload_col), payloadType="InlineBase64")
        for path, payload_col in DEFINITION_PARTS.items()
    ]
    body = json_object(
        displayName=col("model_name"),
        type="SemanticModel",
        definition=json_object(parts=array(*parts)),
    )
    return (
        with_parsed_json(flagged_df, "model_file", "file_text", "struct<>")
        .withColumn("status", status)
        .select(
            "request_id",
            "workspace_id",
            "model_name",
            "status",
            if_accepted(encode_payload("file_text")).alias("bim_payload"),
            if_accepted(encode_payload(lit(SETTINGS_TEXT))).alias("settings_payload"),
        )
        .withColumn("request_body", if_accepted(serialize_json(body)))
    )


def build_blank_model_plan(requests: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Build a create-or-replace script per blank model. Only its latest request needs to run."""
    key_cols = ["workspace_id", "model_name"]
    latest_df = latest_per_key(
        requests.select(*key_cols, *REQUEST_ORDER), key_cols, REQUEST_ORDER
    )
    flagged_df = requests.join(
        latest_df.selectExpr("request_id", "true AS is_last"), "request_id", "left"
    )
    level = coalesce("compatibility_level", lit(DEFAULT_COMPATIBILITY_LEVEL))
    name = col("model_name")
    script = json_object(
        createOrReplace=json_object(
            object=json_object(database=name),
            database=json_object(
                name=name, compatibilityLevel=level, model=json_object(**BLANK_MODEL)
            ),
        )
    )
    return (
        flag_exists(flagged_df, workspaces, ["workspace_id"], "workspace_known")
        .select(
            "request_id",
            *key_cols,
            level.alias("compatibility_level"),
            first_matching_label(
                {**_TARGET_ERROR_CONDITIONS, "replaced": "is_last IS NULL"}, "ok"
            ).alias("status"),
        )
        .withColumn("script", if_accepted(serialize_json(script)))
    )


def build_credential_plan(catalogs: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the credential update for each model's first data source from its gateway metadata."""
    gateway_sources = gateway_datasources(responses, keep_empty=True)
    credential_types = gateway_sources.groupBy("gateway_id", "datasource_id").agg(
        min_by(struct("credential_type"), "position").alias("entry")
    )
    first_sources = catalogs.selectExpr(
        "model_id",
        "array_size(datasource_list) > 0 AS has_source",
        "get(datasource_list, 0).gateway_id AS gateway_id",
        "get(datasource_list, 0).datasource_id AS datasource_id",
    )
    flagged_df = flag_exists(
        first_sources, gateway_sources, ["gateway_id"], "gateway_known"
    )
    status = first_matching_label(
        {
            "no_datasource": "has_source IS NOT TRUE",
            "no_gateway": "NOT gateway_known",
            "not_listed": "entry IS NULL",
        },
        "ok",
    )
    use_caller_identity = "IF(credential_type = 'OAuth2', 'True', 'False')"
    details = json_object(
        credentialType=col("credential_type"),
        **CREDENTIAL_SETTINGS,
        useCallerAADIdentity=col("use_caller_identity"),
    )
    return (
        lookup(flagged_df, credential_types, ["gateway_id", "datasource_id"])
        .select(
            "model_id", "gateway_id", "datasource_id", status.alias("status"), "entry.*"
        )
        .withColumn("use_caller_identity", if_accepted(use_caller_identity))
        .withColumn(
            "request_body",
            if_accepted(serialize_json(json_object(credentialDetails=details))),
        )
    )
