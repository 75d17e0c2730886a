"""User requests: job arguments read from the request log or passed directly."""

import time
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenantlens.operators.rowsets import create_literal_df
from tenantlens.sources.items import resolve_workspace_id
from tenantlens.sources.schemas import TABLES
from tenantlens.sources.tenant import Tenant

REQUEST_ORDER = ("requested_at", "request_id")

# The argument columns populated by each request type.
ARGUMENTS = {
    "add_user": ("user_email", "role_name"),
    "assign_capacity": ("capacity_name",),
    "clear_cache": ("model_name",),
    "create_blank_model": ("model_name", "compatibility_level"),
    "create_measure": (
        "model_name",
        "table_name",
        "measure_name",
        "measure_expression",
    ),
    "create_model": ("model_name", "file_text"),
    "load_table": ("lakehouse_id", "table_name", "source_path", "load_mode"),
    "rebind_report": ("report_name", "model_name"),
    "refresh": ("model_name", "refresh_type", "refresh_objects"),
    "update_measure": ("model_name", "measure_name", "measure_expression"),
    "warm_perspective": ("model_name", "perspective_name", "add_keys"),
}

# Requests passed directly: each has a `workspace` name or id, and the arguments for its type.
DirectRequests = Sequence[Mapping[str, object]]


def get_job_requests(
    tenant: Tenant,
    job_name: str,
    direct_requests: DirectRequests | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return `direct_requests` if given, otherwise the job's logged requests, deduplicated."""
    arguments = [*ARGUMENTS[job_name], *extra_columns]
    columns = ["request_id", "requested_at", "workspace_id", *arguments]
    if direct_requests is not None:
        return _direct_requests_to_log(tenant, direct_requests, arguments).select(
            *columns
        )
    return (
        tenant["job_requests"]
        .where(col("job_name") == job_name)
        .select(*columns)
        .distinct()
    )


def with_null_request_stamp(df: DataFrame) -> DataFrame:
    """Add null `requested_at` and `request_id`, so new registry rows sort before any request."""
    return df.selectExpr(
        "*", "timestamp(NULL) AS requested_at", "bigint(NULL) AS request_id"
    )


def generate_request_stamps() -> Iterator[dict[str, object]]:
    """Generate `requested_at` and `request_id` values for new requests from the current time.

    Unlike logged ids, these are negative. They are seeded from the clock in nanoseconds, so
    they increase within a call and differ from those of earlier calls.
    """
    now = datetime.now(UTC).isoformat()
    return (
        {"requested_at": now, "request_id": request_id}
        for request_id in count(time.time_ns() - 2**63)
    )


def build_log_rows(
    tenant: Tenant, log_table: str, requests: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Convert requests to rows of the raw table `log_table`, with new ids and the current time."""
    rows = [
        {**request, **stamp}
        for request, stamp in zip(requests, generate_request_stamps(), strict=False)
    ]
    return create_literal_df(tenant.spark, rows, TABLES[log_table])


def _direct_requests_to_log(
    tenant: Tenant, requests: DirectRequests, arguments: Sequence[str]
) -> DataFrame:
    """Validate direct requests and convert them to `job_requests` rows."""
    for request in requests:
        if "workspace" not in request or request.keys() - {"workspace", *arguments}:
            raise ValueError(
                f"A request needs a workspace and may have {', '.join(arguments)}."
            )
    workspaces = {request["workspace"] for request in requests}
    workspace_ids = {
        workspace: resolve_workspace_id(tenant, workspace) for workspace in workspaces
    }
    rows = [
        dict(request, workspace_id=workspace_ids[request["workspace"]])
        for request in requests
    ]
    return build_log_rows(tenant, "job_requests", rows)
