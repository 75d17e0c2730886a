"""Jobs that build service API calls from requests and model state, without sending them.

Jobs with a `requests` parameter process the request log unless requests are passed directly.
"""

from pyspark.sql import DataFrame, SparkSession

from tenantlens.plans import cache, creation, rebind, refreshes
from tenantlens.plans.outbox import write_plan_and_outbox
from tenantlens.reports.bindings import merge_bindings
from tenantlens.sinks.store import TableStore
from tenantlens.sources.catalog import listing
from tenantlens.sources.items import MODEL, ItemSelection
from tenantlens.sources.requests import DirectRequests, get_job_requests, build_log_rows
from tenantlens.sources.tenant import Tenant


def rebind_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    reports: list[str] | None = None,
    model: str | None = None,
    workspace: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan rebinding reports to other models in the same workspace.

    Processes the request log, unless `reports` lists the reports in `workspace`
    to bind to `model`.
    """
    tenant = Tenant(spark, data_dir)
    direct_requests = None
    if reports and model and workspace:
        direct_requests = [
            dict(workspace=workspace, report_name=name, model_name=model)
            for name in reports
        ]
    elif reports or model or workspace:
        raise ValueError("Give reports, model and workspace together, or none of them.")
    requests_df = get_job_requests(tenant, "rebind_report", direct_requests)
    plan = rebind.build_rebind_plan(requests_df, tenant["workspace_items"])
    outbox_cols = ("request_id", "workspace_id", "report_id", "request_body")
    return write_plan_and_outbox(
        TableStore(spark, output_dir),
        "rebind",
        plan,
        outbox_cols,
        requests_df.select("request_id"),
    )


def rebind_across_workspaces(
    spark: SparkSession,
    data_dir: str,
    *,
    reports: list[str] | str | None = None,
    report_workspace: str | None = None,
    model: str | None = None,
    model_workspace: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan bulk rebinds of reports to a model in any workspace, and update `report_registry`.

    Processes `rebind_requests` unless `reports`, `report_workspace` and `model` are given.
    Workspaces are specified by name or ID; `model_workspace` defaults to `report_workspace`.
    `status` is 'ok' or identifies what is missing. `is_final` flags each report's last accepted call.
    """
    tenant = Tenant(spark, data_dir)
    store = TableStore(spark, output_dir)
    if reports and model and report_workspace:
        request = {
            "report_names": [reports] if isinstance(reports, str) else list(reports),
            "report_workspace": report_workspace,
            "model_name": model,
            "model_workspace": model_workspace or report_workspace,
        }
        requests_df = build_log_rows(tenant, "rebind_requests", [request])
    elif reports or model or report_workspace or model_workspace:
        raise ValueError(
            "Give reports, report_workspace and model together, or none of them."
        )
    else:
        requests_df = tenant["rebind_requests"].distinct()
    plan = rebind.build_bulk_rebind_plan(
        requests_df, tenant["workspaces"], tenant["workspace_items"]
    )
    outbox_cols = (
        "request_id",
        "report_pos",
        "report_workspace_id",
        "report_id",
        "request_body",
    )
    stored_plan = write_plan_and_outbox(
        store,
        "list_rebind",
        plan,
        (*outbox_cols, "is_final"),
        requests_df.select("request_id"),
    )
    merge_bindings(stored_plan.where("is_final"), tenant["workspace_items"], store)
    return stored_plan.drop("requested_at")


def create_semantic_models(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DirectRequests | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate submitted model files and encode them as create-model API calls.

    `status` is 'ok', 'missing_name', 'missing_workspace' or 'bad_file' (not a single JSON object).
    """
    tenant = Tenant(spark, data_dir)
    requests_df = get_job_requests(tenant, "create_model", requests)
    plan = creation.build_creation_plan(requests_df, tenant["workspaces"])
    outbox_cols = ("request_id", "workspace_id", "request_body")
    return write_plan_and_outbox(
        TableStore(spark, output_dir),
        "create_model",
        plan,
        outbox_cols,
        requests_df.select("request_id"),
    )


def create_blank_models(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DirectRequests | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a creation script for each requested blank model.

    `status` is 'ok', 'missing_name', 'missing_workspace', or 'replaced' if a later request
    creates the same model.
    """
    tenant = Tenant(spark, data_dir)
    requests_df = get_job_requests(tenant, "create_blank_model", requests)
    plan = creation.build_blank_model_plan(requests_df, tenant["workspaces"])
    outbox_cols = ("request_id", "workspace_id", "script")
    return write_plan_and_outbox(
        TableStore(spark, output_dir),
        "blank_model",
        plan,
        outbox_cols,
        requests_df.select("request_id"),
    )


def patch_datasource_credentials(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan the credential update for a newly created model's data source.

    `status` is 'ok', 'no_datasource', 'no_gateway' (no parseable gateway response) or
    'not_listed'. The calls specify a credential type and contain no secrets.
    """
    tenant = Tenant(spark, data_dir)
    models = ItemSelection(tenant, MODEL, model, workspace)
    plan = creation.build_credential_plan(
        models["model_catalogs"], tenant["service_responses"]
    )
    outbox_cols = ("model_id", "gateway_id", "datasource_id", "request_body")
    return write_plan_and_outbox(
        TableStore(spark, output_dir),
        "credentials",
        plan,
        outbox_cols,
        models.ids("model_id"),
    )


def frame_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan a refresh of the tables whose fallback can be resolved by refreshing."""
    models = ItemSelection(Tenant(spark, data_dir), MODEL, model, workspace)
    plan = refreshes.frame_plan(models["model_catalogs"])
    outbox_cols = ("model_id", "refresh_type", "objects_json")
    model_ids = models.ids("model_id")
    return write_plan_and_outbox(
        TableStore(spark, output_dir),
        "frame",
        plan,
        outbox_cols,
        model_ids,
        accepted="table_count > 0",
    )


def refresh_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DirectRequests | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate refresh requests against each model's partitions and count the objects in scope.

    A request without objects covers the whole model. `status` is 'ok', 'invalid_type',
    'missing_model' or 'unknown_object'.
    """
    tenant = Tenant(spark, data_dir)
    requests_df = get_job_requests(tenant, "refresh", requests)
    partitions = listing(tenant["model_catalogs"], "partition")
    plan = refreshes.build_refresh_plan(
        requests_df, tenant["workspace_items"], partitions
    )
    outbox_cols = ("request_id", "model_id", "request_body")
    stored_plan = write_plan_and_outbox(
        TableStore(spark, output_dir),
        "refresh",
        plan,
        outbox_cols,
        requests_df.select("request_id"),
    )
    return stored_plan.drop("request_body")


def warm_resident_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Snapshot the resident columns, then plan a full refresh and the queries that reload them.

    The `resident_columns` snapshot is fully written before any refresh call, because the
    refresh evicts those columns. Running on a subset of models preserves the other models' rows.
    """
    models = ItemSelection(Tenant(spark, data_dir), MODEL, model, workspace)
    columns_df = models["storage_columns"]
    model_ids = models.ids("model_id")
    store = TableStore(spark, output_dir)
    resident_df = store.publish(
        cache.RESIDENT_COLUMNS_TABLE, cache.resident_columns(columns_df), model_ids
    )
    store.publish_all(
        {
            "resident_refresh_outbox": refreshes.build_full_refresh_calls(columns_df),
            "resident_warm_up_outbox": cache.build_warm_up_queries(
                resident_df, "model_id"
            ),
        },
        model_ids,
    )
    return resident_df


def warm_perspective_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DirectRequests | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan the queries that load a perspective's columns into memory, one per table.

    A request for an unknown model or perspective produces no rows.
    """
    tenant = Tenant(spark, data_dir)
    store = TableStore(spark, output_dir)
    requests_df = get_job_requests(tenant, "warm_perspective", requests)
    columns_df = cache.perspective_columns(
        requests_df, tenant["workspace_items"], tenant["model_catalogs"]
    )
    stored_columns = store.publish(
        "perspective_columns", columns_df, requests_df.select("request_id")
    )
    queries = cache.build_warm_up_queries(stored_columns, "request_id", "model_id")
    store.publish(
        "perspective_warm_up_outbox", queries, requests_df.select("request_id")
    )
    return stored_columns


def clear_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DirectRequests | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan clear-cache commands, accepting only names that match exactly one model."""
    tenant = Tenant(spark, data_dir)
    requests_df = get_job_requests(tenant, "clear_cache", requests)
    plan = cache.build_clear_cache_plan(requests_df, tenant["workspace_items"])
    outbox_cols = ("request_id", "model_id", "command")
    request_ids = requests_df.select("request_id")
    stored_plan = write_plan_and_outbox(
        TableStore(spark, output_dir),
        "clear_cache",
        plan,
        outbox_cols,
        request_ids,
        "match_count = 1",
    )
    return stored_plan.drop("command")
