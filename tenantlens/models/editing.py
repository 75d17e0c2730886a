"""Apply measure updates and creations to model files.

Spark joins each file to its changes. The changes are then applied as text edits, which preserves
the formatting and key order of the rest of the file and keeps diffs minimal.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    transform,
)

from tenantlens.functions.expressions import size_or_zero
from tenantlens.functions.json_edits import Node, apply_edits


def apply_measure_changes(
    files: DataFrame, updates: DataFrame, creations: DataFrame
) -> DataFrame:
    """Apply measure changes to `files` (model_id, text), returning `model_json` and change counts.

    `text` must be valid JSON. `updates` provides the new measure_expression for a measure_name.
    `creations` also has a table_name, and its measures are appended in `created_by` order. The text
    of files with no updates or creations is not sent to the Python UDF.
    """
    updates_by_model = updates.groupBy("model_id").agg(
        expr(
            "map_from_entries(collect_set((measure_name, measure_expression))) AS changes"
        )
    )
    creation = struct("created_by", "table_name", "measure_name", "measure_expression")
    creations_by_model = creations.groupBy("model_id").agg(
        sort_array(collect_list(creation)).alias("wishes")
    )

    @arrow_udf("updated_count long, created_count long, text string")
    def edit_model_udf(*columns: pa.Array) -> pa.Array:
        fields = {
            "updated_count": pa.int64(),
            "created_count": pa.int64(),
            "text": pa.string(),
        }
        results = map(_edit_model_json, *(column.to_pylist() for column in columns))
        return pa.array(results, pa.struct(fields))

    text_to_edit = expr("IF(changes IS NULL AND wishes IS NULL, '{}', text)")
    additions = transform("wishes", lambda request: request.dropFields("created_by"))
    return (
        files.join(updates_by_model, "model_id", "left")
        .join(creations_by_model, "model_id", "left")
        .withColumn("new", edit_model_udf(text_to_edit, "changes", additions))
        .select(
            "model_id",
            "new.updated_count",
            "new.created_count",
            (size_or_zero("wishes") - col("new.created_count")).alias("skipped_count"),
            expr(
                "IF(new.updated_count + new.created_count > 0, new.text, text) AS model_json"
            ),
        )
    )


def _edit_model_json(
    text: str, changes: Sequence[tuple[str, str]] | None, wishes: Sequence[dict] | None
) -> tuple[int, int, str]:
    model = Node(text).member("model")
    expressions = dict(changes or ())
    tables = model.entries("tables") if model else []
    measures = [measure for table in tables for measure in table.entries("measures")]
    updates = [
        measure.setting("expression", expressions[_name(measure)])
        for measure in measures
        if _name(measure) in expressions
    ]
    existing_names = set(map(_name, measures))
    tables_by_name = {_name(t): t for t in reversed(tables)}
    additions = defaultdict(list)
    for table, name, expression in (request.values() for request in wishes or ()):
        if table in tables_by_name and name not in existing_names:
            additions[table].append({"name": name, "expression": expression})
    creations = [
        tables_by_name[table].appending("measures", new)
        for table, new in additions.items()
    ]
    return (
        len(updates),
        sum(map(len, additions.values())),
        apply_edits(text, updates + creations),
    )


def _name(entry: Node) -> str | None:
    name = entry.member("name")
    return name and name.string
