"""Plans for rebinding reports to other models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from tenantlens.functions.expressions import first_matching_label
from tenantlens.functions.json_text import json_object, serialize_json
from tenantlens.operators.joins import flag_exists
from tenantlens.operators.latest import latest_per_key
from tenantlens.plans.outbox import ACCEPTED_CONDITION, if_accepted
from tenantlens.scratch import materialize
from tenantlens.sources.items import with_model_id, with_report_id, with_workspace_id
from tenantlens.sources.requests import REQUEST_ORDER


def resolve_rebinds(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Add `report_id` and `model_id` by resolving each request's names within its workspace."""
    return with_model_id(with_report_id(requests, items), items)


def build_rebind_plan(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return each rebind request with its resolved IDs, status and request body."""
    return (
        resolve_rebinds(requests, items)
        .select(
            "request_id",
            "workspace_id",
            "report_id",
            "model_id",
            _rebind_status("report", "model"),
        )
        .withColumn("request_body", _rebind_body())
    )


def build_bulk_rebind_plan(
    requests: DataFrame, workspaces: DataFrame, items: DataFrame
) -> DataFrame:
    """Build one rebind call per report listed in each bulk request.

    The report and model workspaces each default to the caller's. Workspaces and the model are
    resolved once per request, before its report list is exploded.
    """
    for workspace_col in ("report_workspace", "model_workspace"):
        defaulted_df = requests.withColumn(
            workspace_col, coalesce(workspace_col, "workspace_id")
        )
        requests = with_workspace_id(
            defaulted_df, workspaces, workspace_col, f"{workspace_col}_id"
        )
    exploded_df = with_model_id(requests, items, "model_workspace_id").selectExpr(
        "* EXCEPT (report_names)",
        "posexplode(report_names) AS (report_pos, report_name)",
    )
    entities = ("report_workspace", "model_workspace", "report", "model")
    calls = materialize(
        with_report_id(exploded_df, items, "report_workspace_id")
        .select(
            *REQUEST_ORDER,
            "report_pos",
            *(f"{name}_id" for name in entities),
            _rebind_status(*entities),
        )
        .withColumn("request_body", _rebind_body())
    )
    order_cols = [*REQUEST_ORDER, "report_pos"]
    latest_calls = latest_per_key(
        calls.where(ACCEPTED_CONDITION).select("report_id", *order_cols),
        ["report_id"],
        order_cols,
    )
    return flag_exists(calls, latest_calls, ["request_id", "report_pos"], "is_final")


def _rebind_status(*entities: str) -> Column:
    """Return 'missing_<entity>' for the first of `entities` with a null ID, otherwise 'ok'."""
    error_conditions = {f"missing_{name}": f"{name}_id IS NULL" for name in entities}
    return first_matching_label(error_conditions, "ok").alias("status")


def _rebind_body() -> Column:
    return if_accepted(serialize_json(json_object(datasetId=col("model_id"))))
