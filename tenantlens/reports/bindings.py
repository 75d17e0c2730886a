"""Maintain the registry of report-to-model bindings."""

from pyspark.sql import DataFrame

from tenantlens.operators.rowsets import filter_by_values
from tenantlens.sinks.store import TableStore
from tenantlens.sources.items import REPORT
from tenantlens.sources.requests import REQUEST_ORDER, with_null_request_stamp

REGISTRY_TABLE = "report_registry"


def merge_bindings(
    rebinds: DataFrame, items: DataFrame, store: TableStore
) -> DataFrame:
    """Merge resolved rebind requests into the stored registry and return the resulting bindings."""
    initial_bindings = filter_by_values(items, item_type=REPORT).selectExpr(
        "item_id AS report_id",
        "bound_model_id AS previous_model_id",
        "bound_model_id AS model_id",
    )
    updates = rebinds.select("report_id", "model_id", *REQUEST_ORDER).dropna()
    merged = store.merge_registry(
        REGISTRY_TABLE,
        with_null_request_stamp(initial_bindings),
        updates,
        ["report_id"],
        REQUEST_ORDER,
    )
    return merged.selectExpr(
        "* EXCEPT (requested_at)",
        "model_id IS DISTINCT FROM previous_model_id AS changed",
    )
