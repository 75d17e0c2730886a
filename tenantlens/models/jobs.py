"""Jobs that list, analyse and edit semantic models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenantlens.models import catalog, dependencies, editing, files, measures, synonyms
from tenantlens.models.descriptions import (
    LISTINGS,
    describe_models,
    resolve_named_models,
)
from tenantlens.operators.rowsets import filter_by_values, select_columns
from tenantlens.sinks.store import TableStore
from tenantlens.sources.definitions import MODEL_FILE, get_item_backups
from tenantlens.sources.items import MODEL, ItemSelection, with_model_id
from tenantlens.sources.requests import DirectRequests, get_job_requests
from tenantlens.sources.tenant import Tenant

_TABLE_COLUMNS = {
    "model_id": "model_id",
    "table_id": "table_id",
    "table_name": "table_name",
    "hidden": "is_hidden",
    "data_category": "data_category",
    "description": "description",
}


def export_model_catalog(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the fifteen catalog listings as flat tables, and count their rows per model."""
    tenant = Tenant(spark, data_dir).check(
        "model_catalogs", "model_tables", "model_columns"
    )
    return catalog.export_catalog(tenant, TableStore(spark, output_dir))


def list_model_objects(
    spark: SparkSession,
    data_dir: str,
    *,
    listing: str = "column",
    where: dict[str, object] | None = None,
    model: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Read one catalog listing across all models, such as column, relationship or translation.

    `where` maps column names to the value, or list of values, to filter on.
    """
    models = _select_models(spark, data_dir, model, workspace)
    return filter_by_values(catalog.build_listing(models, listing), **(where or {}))


def find_model_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    condition: str = "table_name = 'Calendar' AND NOT is_hidden",
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Search the tables of all models, by default for visible tables named Calendar.

    `condition` is a SQL predicate on the table listing; `columns` maps output names to SQL
    expressions.
    """
    matching_tables = Tenant(spark, data_dir)["model_tables"].where(condition)
    return select_columns(matching_tables, columns or _TABLE_COLUMNS)


def get_model_definition(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Back up model files as decoded JSON in `model_backups`, flagging missing or corrupt files."""
    models = _select_models(spark, data_dir, model, workspace)
    definitions = models.rows("item_definitions", "item_id")
    backups = get_item_backups(
        models.items, definitions, MODEL_FILE
    ).withColumnsRenamed(
        {"item_id": "model_id", "display_name": "model_name", "text": "model_json"}
    )
    return TableStore(spark, output_dir).publish(
        "model_backups", backups, models.ids("model_id")
    )


def model_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List models with the storage mode, compatibility level and object counts from their files."""
    tenant = Tenant(spark, data_dir)
    return files.properties(
        ItemSelection(tenant, MODEL).items, tenant["item_definitions"]
    )


def named_model_properties(
    spark: SparkSession,
    data_dir: str,
    *,
    properties: Sequence[str] = files.DEFAULT_PROPERTIES,
    model: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Read scalar properties from the latest model files by dotted path."""
    definitions = _select_models(spark, data_dir, model, workspace).rows(
        "item_definitions", "item_id"
    )
    return files.extract_properties(definitions, properties)


def describe_named_models(
    spark: SparkSession,
    data_dir: str,
    *,
    models: DirectRequests | None = None,
    properties: Sequence[str] = files.DEFAULT_PROPERTIES,
    listings: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write documentation listings for the requested models, and return row counts per model.

    `models` are JSON objects with a workspace (name or id) and a model_name, and default to all
    models in the request log. `listings` selects a subset of the eleven listings. Existing rows for
    other models are preserved. An unmatched model name produces one row with no listing.
    """
    tenant = Tenant(spark, data_dir)
    requested = resolve_named_models(tenant, models)
    return describe_models(
        tenant, requested, properties, listings, TableStore(spark, output_dir)
    )


def model_file_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List measures from the latest model files. Useful when a catalog is stale."""
    return files.extract_measures(Tenant(spark, data_dir)["item_definitions"])


def partition_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """List partitions with their source queries formatted for HTML."""
    return LISTINGS["partition_listing"](
        _select_models(spark, data_dir, model, workspace)
    )


def measure_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """List measures with their expressions, as plain text and as HTML."""
    return LISTINGS["measure_listing"](
        _select_models(spark, data_dir, model, workspace)
    )


def role_members(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """List security roles and their members."""
    return LISTINGS["role_members"](_select_models(spark, data_dir, model, workspace))


def row_level_security(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """List the row filters of all roles, flagging those whose table no longer exists."""
    return LISTINGS["row_level_security"](
        _select_models(spark, data_dir, model, workspace)
    )


def direct_lake_check(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Report which models use Direct Lake, along with their SQL endpoints.

    A model qualifies if it has at least one Direct Lake partition. The endpoint's host and id are
    the first two quoted strings in the model's connection expression.
    """
    return LISTINGS["direct_lake_check"](
        _select_models(spark, data_dir, model, workspace)
    )


def direct_lake_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """List Direct Lake tables with their source tables."""
    return LISTINGS["direct_lake_tables"](
        _select_models(spark, data_dir, model, workspace)
    )


def fallback_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """Describe why Direct Lake tables fall back to the slower DirectQuery mode."""
    return LISTINGS["fallback_reasons"](
        _select_models(spark, data_dir, model, workspace)
    )


def list_synonyms(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
) -> DataFrame:
    """List each culture's synonyms for model objects, merging terms that differ only in case.

    Later occurrences of a term override earlier ones, property by property. `object_type` is null
    if the object no longer exists in the model.
    """
    return LISTINGS["list_synonyms"](_select_models(spark, data_dir, model, workspace))


def ambiguous_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find synonyms that refer to multiple objects, along with the best match for each.

    Deleted terms are ignored. The best match has the highest weight, with ties broken by name.
    """
    return synonyms.find_ambiguous_terms(
        synonyms.merge_terms(_read_catalogs(spark, data_dir))
    )


def measure_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve transitive dependencies between measures for impact analysis.

    `depth` is 1 for a direct reference. A measure that depends on itself is part of a cycle.
    """
    return dependencies.measure_dependencies(_read_catalogs(spark, data_dir))


def relationship_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which tables each table can be grouped by, and count the shortest paths to them.

    Only active relationships are followed, in the many-to-one direction. A `route_count` above 1
    means the grouping is ambiguous. It is null if the count overflows a bigint.
    """
    return dependencies.relationship_paths(_read_catalogs(spark, data_dir))


def create_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DirectRequests | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Add the requested measures to `measure_registry`; rejected requests go to `measure_refusals`.

    Requests are applied in order. Each gets the status 'created', 'missing_model', 'invalid' (no
    name or expression), 'exists' (in any table of the model) or 'missing_table'.
    """
    tenant = Tenant(spark, data_dir)
    store = TableStore(spark, output_dir)
    creations = _load_model_requests(tenant, "create_measure", requests)
    return measures.create_measures(
        creations, _load_registry(tenant, store), tenant["model_tables"], store
    )


def update_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DirectRequests | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the requested expression changes to `measure_registry`, and return it.

    The latest request per measure is applied. Requests for unknown models or measures are ignored.
    """
    tenant = Tenant(spark, data_dir)
    store = TableStore(spark, output_dir)
    updates = _load_model_requests(tenant, "update_measure", requests)
    return measures.update_measures(updates, _load_registry(tenant, store), store)


def save_measures_to_model_files(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    workspace: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply logged measure changes to each readable model file and write `edited_model_files`.

    Requests follow the rules of `update_measures` and `create_measures`. A creation is skipped if
    the file lacks the target table or already has the measure name. Other content is unchanged.
    """
    models = _select_models(spark, data_dir, model, workspace)
    registry = measures.collected_measures(models["model_catalogs"])
    updates, creations = (
        _load_model_requests(models.tenant, job, None)
        for job in ("update_measure", "create_measure")
    )
    originals = get_item_backups(
        models.items, models.rows("item_definitions", "item_id"), MODEL_FILE
    )
    edited = editing.apply_measure_changes(
        originals.where("status = 'ok'").selectExpr("item_id AS model_id", "text"),
        measures.updated(registry, updates).where("request_id IS NOT NULL"),
        measures.validate_creation_requests(
            creations, registry, models["model_tables"]
        ).where("status = 'created'"),
    )
    return TableStore(spark, output_dir).publish(
        "edited_model_files", edited, models.ids("model_id")
    )


def _select_models(
    spark: SparkSession, data_dir: str, model: str | None, workspace: str | None
) -> ItemSelection:
    return ItemSelection(Tenant(spark, data_dir), MODEL, model, workspace)


def _load_registry(tenant: Tenant, store: TableStore) -> DataFrame:
    return measures.open_registry(
        tenant["model_catalogs"], tenant["workspace_items"], store
    )


def _read_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tenant(spark, data_dir)["model_catalogs"]


def _load_model_requests(
    tenant: Tenant, job_name: str, requests: DirectRequests | None
) -> DataFrame:
    return with_model_id(
        get_job_requests(tenant, job_name, requests), tenant["workspace_items"]
    )
