"""Model documentation listings for any selection of models."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode_outer,
    isnotnull,
    lit,
    map_from_arrays,
    when,
)

from tenantlens.functions.expressions import or_zero
from tenantlens.memory.sizes import hottest_columns
from tenantlens.models import catalog, files, lake, synonyms
from tenantlens.operators.joins import lookup
from tenantlens.operators.rowsets import create_literal_df, row_counts
from tenantlens.refresh.status import status_of
from tenantlens.scratch import materialize
from tenantlens.session import run_concurrently
from tenantlens.sinks.store import TableStore
from tenantlens.sources.items import (
    MODEL,
    ItemSelection,
    with_model_id,
    with_workspace_id,
)
from tenantlens.sources.requests import DirectRequests
from tenantlens.sources.tenant import Tenant


def _list_synonyms(models: ItemSelection) -> DataFrame:
    catalogs = models["model_catalogs"]
    columns = catalog.build_listing(models, "column")
    return synonyms.with_object_types(synonyms.merge_terms(catalogs), catalogs, columns)


# Each listing filters the raw tables first, so unselected models are never parsed or ranked.
LISTINGS: dict[str, Callable[[ItemSelection], DataFrame]] = {
    "list_synonyms": _list_synonyms,
    "fallback_reasons": lambda models: lake.fallback_reasons(models["model_catalogs"]),
    "direct_lake_check": lambda models: lake.lake_connections(models["model_catalogs"]),
    "direct_lake_tables": lambda models: lake.lake_tables(models["model_catalogs"]),
    "hottest_columns": lambda models: hottest_columns(models["storage_columns"]),
    "refresh_status": status_of,
    "partition_listing": lambda models: catalog.partition_listing(
        models["model_catalogs"]
    ),
    "measure_listing": lambda models: catalog.measure_listing(
        models["model_catalogs"], models.tenant["workspace_items"]
    ),
    "role_members": lambda models: catalog.role_members(models["model_catalogs"]),
    "row_level_security": lambda models: catalog.check_security_rules(
        models["model_catalogs"], models["model_tables"]
    ),
}


def resolve_named_models(
    tenant: Tenant, direct_requests: DirectRequests | None
) -> DataFrame:
    """Resolve each distinct requested (workspace_id, model_name) to its model_id.

    Falls back to the logged job requests if `direct_requests` is None.
    """
    if direct_requests is None:
        requests = tenant["job_requests"]
    elif any(
        request.keys() != {"workspace", "model_name"} for request in direct_requests
    ):
        raise ValueError("Name each model by its workspace and its model_name.")
    else:
        direct_df = create_literal_df(
            tenant.spark, direct_requests, "workspace string, model_name string"
        )
        resolved_df = with_workspace_id(
            direct_df, tenant["workspaces"], "workspace", "found"
        )
        requests = resolved_df.withColumn(
            "workspace_id", coalesce("found", "workspace")
        )
    model_names = (
        requests.select("workspace_id", "model_name")
        .dropna(subset="model_name")
        .distinct()
    )
    return materialize(with_model_id(model_names, tenant["workspace_items"]))


def describe_models(
    tenant: Tenant,
    requested_models: DataFrame,
    properties: Sequence[str],
    listing_names: Sequence[str] | None,
    store: TableStore,
) -> DataFrame:
    """Write the given listings (all by default) for `requested_models` and return row counts.

    `requested_models` is the output of `resolve_named_models`.
    """
    models = ItemSelection(tenant, MODEL, among=requested_models.select("model_id"))
    builders = LISTINGS | {
        "properties": lambda selection: files.extract_properties(
            selection.rows("item_definitions", "item_id"), properties
        )
    }
    listing_names = list(dict.fromkeys(listing_names or builders))
    if unknown := [name for name in listing_names if name not in builders]:
        raise ValueError(
            f"Unknown listings {unknown}; choose from {', '.join(builders)}."
        )
    published = run_concurrently(
        tenant.spark,
        lambda name: store.publish(
            name, builders[name](models), models.ids("model_id")
        ),
        listing_names,
    )
    counts = row_counts(dict(zip(listing_names, published, strict=True)), "model_id")
    per_listing = map_from_arrays(
        lit(listing_names), array(*map(or_zero, listing_names))
    )
    entries = explode_outer(when(isnotnull("model_id"), per_listing))
    return (
        lookup(requested_models, counts, ["model_id"])
        .select("*", entries.alias("listing", "row_count"))
        .select("workspace_id", "model_name", "listing", "model_id", "row_count")
    )
