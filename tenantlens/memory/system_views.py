"""The engine's system views across all models, exposed as Spark SQL tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tenantlens.sources.catalog import listing
from tenantlens.sources.schemas import CATALOG_LISTINGS
from tenantlens.sources.tenant import Tenant


def system_views(tenant: Tenant) -> dict[str, Callable[[], DataFrame]]:
    """Map each view name to a reader function. Duplicate rows from the collector are dropped."""

    def read_catalog_view(name: str) -> DataFrame:
        return listing(tenant["model_catalogs"], name)

    return {
        "sessions": lambda: tenant["model_sessions"].distinct(),
        "table": lambda: tenant["model_tables"],
        "column": lambda: tenant["model_columns"],
        "storage_columns": lambda: tenant["storage_columns"].distinct(),
        "column_segments": lambda: tenant["column_segments"].distinct(),
        **{name: partial(read_catalog_view, name) for name in CATALOG_LISTINGS},
    }
