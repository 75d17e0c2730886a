"""Jobs that trace lineage from model objects to the reports that depend on them."""

from pyspark.sql import DataFrame, SparkSession

from tenantlens.lakehouse.lineage import table_lineage
from tenantlens.lakehouse.listing import parse_table_listings
from tenantlens.memory.sizes import SIZE_INPUTS, column_sizes
from tenantlens.plans.rebind import resolve_rebinds
from tenantlens.reports.documents import parse_latest_reports, parse_reports
from tenantlens.reports.fields import extract_field_usage
from tenantlens.session import checkpoint
from tenantlens.sources.definitions import REPORT_FILE, get_latest_fetches
from tenantlens.sources.requests import get_job_requests
from tenantlens.sources.tenant import Tenant
from tenantlens.usage import fields, impact, unused

_MODEL_METADATA_TABLES = ("model_catalogs", "model_tables", "model_columns")


def field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports, visuals and filters that depend on each model field.

    Usage is attributed to the report's bound model, even if that model lacks the field.
    A visual that references a field twice is counted once.
    """
    return fields.aggregate_field_usage(_load_bound_field_uses(Tenant(spark, data_dir)))


def broken_report_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that reports reference but their models do not define.

    `problem` is 'missing_table' if the whole table is missing, otherwise 'missing_object'.
    """
    tenant = Tenant(spark, data_dir)
    return fields.find_broken_fields(
        _load_bound_field_uses(tenant),
        *[tenant[name] for name in _MODEL_METADATA_TABLES]
    )


def rebind_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each rebind request for fields missing from the target model, before it is applied.

    `is_safe` is null if the report's definition is missing or cannot be parsed.
    """
    tenant = Tenant(spark, data_dir)
    requests = get_job_requests(tenant, "rebind_report")
    resolved = resolve_rebinds(requests, tenant["workspace_items"])
    rebinds = checkpoint(
        resolved.select("request_id", "report_id", "model_id").dropna()
    )
    # Decode only the requested reports. A sort-merge join reuses the shuffle that finds the
    # latest fetch, and prevents the payloads from being broadcast.
    report_ids = rebinds.selectExpr("report_id AS item_id").distinct().hint("merge")
    fetches = get_latest_fetches(tenant["item_definitions"], REPORT_FILE).join(
        report_ids, "item_id"
    )
    model_fields = fields.list_model_fields(
        *[tenant[name] for name in _MODEL_METADATA_TABLES]
    )
    return fields.compute_rebind_impact(
        rebinds, extract_field_usage(parse_reports(fetches)), model_fields
    )


def unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that could be dropped, with the bytes each would free.

    A column is used if any report field, relationship, hierarchy level, measure or security rule
    references it. Reports that fail to parse are ignored, so check `report_parse_errors` first.
    """
    tenant = Tenant(spark, data_dir)
    sizes = column_sizes(*[tenant[name] for name in SIZE_INPUTS])
    return unused.find_unused_columns(
        sizes, _load_bound_field_uses(tenant), tenant["model_catalogs"]
    )


def unused_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify measures as directly used, indirectly used or unused by reports.

    `distance` is the shortest dependency path from a measure used in a report visual or filter.
    """
    tenant = Tenant(spark, data_dir)
    return unused.classify_measure_usage(
        _load_bound_field_uses(tenant), tenant["model_catalogs"]
    )


def lakehouse_table_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the models, measures and reports that depend on each lakehouse table.

    A measure is a dependent if it references a model table sourced from it, directly or through
    other measures. A report is a dependent if it uses a field of that table or a dependent measure.
    """
    tenant = Tenant(spark, data_dir)
    catalogs = tenant["model_catalogs"]
    responses = tenant["service_responses"]
    lakehouse_tables = parse_table_listings(responses).selectExpr(
        "lakehouse_id", "explode(tables.name) AS table_name"
    )
    lineage = table_lineage(catalogs, responses)
    return impact.compute_table_impact(
        lakehouse_tables, lineage, catalogs, _load_bound_field_uses(tenant)
    )


def _load_bound_field_uses(tenant: Tenant) -> DataFrame:
    field_uses = extract_field_usage(parse_latest_reports(tenant["item_definitions"]))
    return fields.get_bound_field_uses(field_uses, tenant["workspace_items"])
