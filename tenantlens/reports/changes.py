"""Detect changes to visuals between consecutive fetches of a report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, sha2, struct, transform

from tenantlens.functions.expressions import first_matching_label, flat_map
from tenantlens.functions.json_text import number, parse_json_document
from tenantlens.operators.joins import lookup
from tenantlens.operators.ordering import pair_consecutive_times
from tenantlens.reports import shapes
from tenantlens.reports.documents import parse_reports
from tenantlens.session import checkpoint
from tenantlens.sources.definitions import REPORT_FILE, get_file_fetches

_GEOMETRY_FIELDS = ("x", "y", "z", "width", "height")
_CHANGE_CONDITIONS = {
    "added": "before IS NULL",
    "removed": "after IS NULL",
    "edited": "before.content != after.content",
    "moved": "before.geometry != after.geometry",
}


def visual_changes(definitions: DataFrame) -> DataFrame:
    """Return visuals added, removed, edited or moved since each report's previous parseable fetch.

    The visuals in each fetch are hashed once. Comparisons are keyed by fetch rather than by
    report to avoid skew from frequently fetched reports.
    """
    versions = checkpoint(
        parse_reports(
            _filter_comparable_fetches(get_file_fetches(definitions, REPORT_FILE))
        )
        .where("report IS NOT NULL")
        .select(
            "report_id",
            "fetched_at",
            flat_map("report.sections", _visual_digests).alias("visuals"),
        )
    )
    fetch_pairs = pair_consecutive_times(
        versions, "report_id", "fetched_at", "previous_fetched_at"
    )
    exploded = fetch_pairs.selectExpr(
        "*", "explode(array(previous_fetched_at, fetched_at)) AS seen_at"
    )
    return (
        exploded.join(
            versions.withColumnRenamed("fetched_at", "seen_at"),
            ["report_id", "seen_at"],
        )
        .selectExpr("* EXCEPT (visuals)", "posexplode(visuals) AS (place, visual)")
        .where("visual.page_id IS NOT NULL AND visual.visual_id IS NOT NULL")
        .groupBy(*fetch_pairs.columns, "visual.page_id", "visual.visual_id")
        .agg(
            expr(
                "min_by(visual, IF(seen_at = previous_fetched_at, place, NULL)) AS before"
            ),
            expr("min_by(visual, IF(seen_at = fetched_at, place, NULL)) AS after"),
        )
        .select(
            "report_id",
            "fetched_at",
            "page_id",
            "visual_id",
            first_matching_label(_CHANGE_CONDITIONS).alias("change_kind"),
            "previous_fetched_at",
        )
        .where("change_kind IS NOT NULL")
    )


def _filter_comparable_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches and drop reports fetched only once, which need not be decoded."""
    keys = ["item_id", "fetched_at"]
    fetch_keys = fetches.select(*keys).distinct()
    refetched = fetch_keys.groupBy("item_id").count().where("count > 1")
    comparable_keys = lookup(fetch_keys, refetched, ["item_id"], "left_semi")
    # Joining on the full key reuses the deduplication shuffle.
    return fetches.dropDuplicates(keys).join(comparable_keys.hint("merge"), keys)


def _visual_digests(page: Column) -> Column:
    """Return the IDs, SHA-256 config and filter digests, and geometry of a page's containers."""

    def build_digest(container: Column) -> Column:
        hashes = [sha2(container[field], 256) for field in ("config", "filters")]
        return struct(
            page["name"].alias("page_id"),
            parse_json_document(container["config"], shapes.VISUAL_IDENTITY_SCHEMA)[
                "name"
            ].alias("visual_id"),
            array(*hashes).alias("content"),
            array(*[number(container[field]) for field in _GEOMETRY_FIELDS]).alias(
                "geometry"
            ),
        )

    return transform(page["visualContainers"], build_digest)
