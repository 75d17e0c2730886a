"""Parse fetched definition files into report, page and visual rows.

Once the latest fetch is selected, each row is exploded independently. Related parts of a report
are matched within its row, so no further shuffle is needed and page or visual names cannot
collide across reports.

Each level projects the columns it needs from its parent *before* exploding. Otherwise the
optimizer may copy the entire parent onto every child row, which is quadratic in the parent's size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, isnotnull, isnull, transform, when

from tenantlens.functions.encoding import decode_payload
from tenantlens.functions.expressions import flat_map
from tenantlens.functions.json_text import parse_json_document, with_parsed_json
from tenantlens.reports import shapes
from tenantlens.scratch import Scratch
from tenantlens.sources.definitions import REPORT_FILE, get_latest_fetches

_CONFIG_SCHEMAS = {
    "report": shapes.REPORT_CONFIG_SCHEMA,
    "page": shapes.PAGE_CONFIG_SCHEMA,
    "visual": shapes.VISUAL_SCHEMA,
}
# Fields the listings need from each element besides its JSON strings. Children are pruned to stubs.
_FIELDS_BY_LEVEL = {
    "report": """report.publicCustomVisuals, report.resourcePackages,
        transform(report.sections, s -> (s.name AS name, s.displayName AS displayName)) sections""",
    "page": """page.width AS width, page.height AS height, page.displayOption AS displayOption,
        transform(page.visualContainers, c -> true) AS visualContainers""",
    "container": ", ".join(
        f"container.{n} AS {n}" for n in ("x", "y", "z", "width", "height")
    ),
}


def parse_reports(fetches: DataFrame) -> DataFrame:
    """Return (report_id, workspace_id, fetched_at, report); `report` is null if parsing fails."""
    parsed = with_parsed_json(
        fetches, "report", decode_payload("payload"), shapes.REPORT_SCHEMA
    )
    return parsed.selectExpr(
        "item_id AS report_id", "workspace_id", "fetched_at", "report"
    )


def parse_latest_reports(definitions: DataFrame) -> DataFrame:
    """Parse each report's latest definition, with no fallback to older versions."""
    return parse_reports(get_latest_fetches(definitions, REPORT_FILE))


class Reports:
    """Report-, page- and visual-level views of the output of `parse_reports`.

    Each listing passes a schema for the `config` or `filters` JSON it needs. Nothing else is parsed.
    """

    def __init__(self, parsed: DataFrame):
        self._parsed = parsed

    def whole(self, config: str | None = None, filters: str | None = None) -> DataFrame:
        """Return one row per parseable report: report_id, workspace_id, report, config, filters."""
        return _opened(
            self._parsed.where("report IS NOT NULL"), "report", config, filters
        )

    def pages(self, config: str | None = None, filters: str | None = None) -> DataFrame:
        """Return one row per page: report_id, page_id, page_name, page, config, filters."""
        return _opened(self._page_rows(), "page", config, filters)

    def visuals(self, schema: str, filters: str | None = None) -> DataFrame:
        """Return one row per container with a parseable config, parsed into `visual`.

        Rows also include the report's `installed` custom visuals, page_id, page_name, container
        and visual_id. If `filters` is given, containers without filters may be dropped.
        """
        containers = self._page_rows(
            "report.publicCustomVisuals AS installed"
        ).selectExpr("* EXCEPT (page)", "explode(page.visualContainers) AS container")
        if filters:
            containers = containers.where("container.filters != '[]'")
        visuals = with_parsed_json(containers, "visual", "container.config", schema)
        valid_visuals = visuals.where("visual IS NOT NULL").selectExpr(
            "*", "visual.name AS visual_id"
        )
        return _opened(valid_visuals, "container", None, filters)

    def installs(self) -> DataFrame:
        """Return workspace_id and visual `types` for each report with `installed` custom visuals."""
        configs = flat_map(
            "report.sections", lambda page: page["visualContainers"]["config"]
        )
        visuals = transform(
            configs,
            lambda config: parse_json_document(config, shapes.VISUAL_IDENTITY_SCHEMA),
        )
        return self._parsed.where("array_size(report.publicCustomVisuals) > 0").select(
            "report_id",
            "workspace_id",
            col("report.publicCustomVisuals").alias("installed"),
            visuals["singleVisual"]["visualType"].alias("types"),
        )

    def damage(self) -> DataFrame:
        """Return `explode_elements` rows with the parse error flags bad_config and bad_filters."""
        schemas = {"config": "struct<>", "filters": "array<struct<>>"}
        return explode_elements(self._parsed).withColumns(
            {
                f"bad_{column}": isnotnull(column)
                & isnull(parse_json_document(column, schema))
                for column, schema in schemas.items()
            }
        )

    def _page_rows(self, *extra_columns: str) -> DataFrame:
        reports = self._parsed.selectExpr(
            "report_id", *extra_columns, "report.sections"
        )
        pages = reports.selectExpr("* EXCEPT (sections)", "explode(sections) AS page")
        return pages.selectExpr(
            "*", "page.name AS page_id", "page.displayName AS page_name"
        )


class StagedReports(Reports):
    """`Reports` backed by a Parquet staging table, so JSON is parsed once for all listings.

    Schema arguments are ignored, since each listing reads only the columns and fields it uses.
    """

    def __init__(self, parsed: DataFrame, scratch: Scratch):
        super().__init__(parsed)
        elements = explode_elements(parsed, details=True)
        elements = with_parsed_json(
            elements, "listed", "filters", shapes.FILTERS_SCHEMA
        )
        for level, schema in _CONFIG_SCHEMAS.items():
            config_json = when(col("level") == level, col("config"))
            elements = with_parsed_json(
                elements, f"{level}_config", config_json, schema
            )
        all_configs_null = " AND ".join(
            f"{level}_config IS NULL" for level in _CONFIG_SCHEMAS
        )
        self._elements = scratch.write(
            elements.selectExpr(
                "* EXCEPT (config, filters, listed)",
                "listed AS filters",
                "config IS NOT NULL AS has_config",
                f"config IS NOT NULL AND {all_configs_null} AS bad_config",
                "filters IS NOT NULL AND listed IS NULL AS bad_filters",
            )
        )

    def whole(self, config: str | None = None, filters: str | None = None) -> DataFrame:
        reports = self._elements.where("level = 'report' AND readable")
        return reports.withColumnRenamed("report_config", "config")

    def pages(self, config: str | None = None, filters: str | None = None) -> DataFrame:
        return self._elements.where("level = 'page'").withColumnRenamed(
            "page_config", "config"
        )

    def visuals(self, schema: str, filters: str | None = None) -> DataFrame:
        visuals = self._elements.where(
            "level = 'visual' AND has_config AND NOT bad_config"
        )
        return visuals.selectExpr(
            "*", "visual_config AS visual", "visual_config.name AS visual_id"
        )

    def installs(self) -> DataFrame:
        types = collect_list("visual_config.singleVisual.visualType").alias("types")
        with_custom_visuals = self._elements.where("array_size(installed) > 0")
        return with_custom_visuals.groupBy(
            "report_id", "workspace_id", "installed"
        ).agg(types)

    def damage(self) -> DataFrame:
        return self._elements


def explode_elements(reports: DataFrame, details: bool = False) -> DataFrame:
    """Explode reports into one row per report, page and container in a single pass.

    Columns: report_id, readable, level ('report', 'page' or 'visual'), page_pos, visual_pos,
    page_id and the element's raw config and filters. An unparseable report still gets a row.
    `details` adds workspace_id, installed, page_name and the fields in `_FIELDS_BY_LEVEL`.
    """

    def element_struct_sql(level: str, node: str) -> str:
        has_page = node != "report"
        fields = {
            "level": f"'{level}'",
            "page_pos": "page_pos" if has_page else "NULL",
            "visual_pos": "visual_pos" if node == "container" else "NULL",
            "page_id": "page.name" if has_page else "NULL",
            "config": f"{node}.config",
            "filters": f"{node}.filters",
        }
        if details:
            fields["page_name"] = "page.displayName" if has_page else "NULL"
            fields |= dict.fromkeys(_FIELDS_BY_LEVEL, "NULL") | {
                node: f"struct({_FIELDS_BY_LEVEL[node]})"
            }
        return f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"

    elements_sql = f"""array({element_struct_sql("report", "report")}) || flatten(transform(
        nvl(report.sections, array()),
        (page, page_pos) -> array({element_struct_sql("page", "page")}) || transform(
            nvl(page.visualContainers, array()),
            (container, visual_pos) -> {element_struct_sql("visual", "container")})))"""
    extra_columns = (
        ["workspace_id", "report.publicCustomVisuals AS installed"] if details else []
    )
    flagged = reports.selectExpr(
        "report_id", "report IS NOT NULL AS readable", *extra_columns, "report"
    )
    return flagged.selectExpr("* EXCEPT (report)", f"inline({elements_sql})")


def _opened(
    df: DataFrame, node: str, config: str | None, filters: str | None
) -> DataFrame:
    for field, schema in {"config": config, "filters": filters}.items():
        if schema:
            df = with_parsed_json(df, field, f"{node}.{field}", schema)
    return df
