"""Readers for fetched report and model definition files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from tenantlens.functions.encoding import decode_payload, decode_base64_payload
from tenantlens.functions.expressions import first_matching_label
from tenantlens.functions.json_text import exceeded_limit, with_parsed_json
from tenantlens.operators.latest import latest_per_key

REPORT_FILE = "report.json"
MODEL_FILE = "model.bim"


def get_file_fetches(definitions: DataFrame, file_path: str) -> DataFrame:
    """Return a file's fetches, including duplicates: (item_id, workspace_id, fetched_at, payload)."""
    return definitions.where(col("file_path") == file_path).select(
        "item_id", "workspace_id", "fetched_at", "payload"
    )


def get_latest_fetches(definitions: DataFrame, file_path: str) -> DataFrame:
    """Return each item's latest fetch of a file. Older fetches are dropped before any decoding."""
    return latest_per_key(
        get_file_fetches(definitions, file_path), ["item_id"], ["fetched_at"]
    )


def get_item_backups(
    items: DataFrame, definitions: DataFrame, file_path: str
) -> DataFrame:
    """Return each item with the decoded text of its latest file and a read status.

    Columns: item_id, workspace_id, display_name, status ('ok', 'missing' or 'unreadable'),
    fetched_at and text, which is null unless the status is 'ok'. If a file exceeds a parser
    limit, its status is the limit name returned by `exceeded_limit`.
    """
    latest_df = get_latest_fetches(definitions, file_path).drop("workspace_id")
    decoded_df = (
        items.select("item_id", "workspace_id", "display_name")
        # Payloads are far larger than Spark estimates, so they must never be broadcast.
        .join(latest_df.hint("merge"), "item_id", "left").withColumn(
            "text", decode_payload("payload")
        )
    )
    base_status = first_matching_label(
        {"missing": "fetched_at IS NULL", "ok": "root IS NOT NULL"}
    )
    status = coalesce(base_status, exceeded_limit("text"), lit("unreadable"))
    return with_parsed_json(decoded_df, "root", "text", "struct<>").select(
        "item_id",
        "workspace_id",
        "display_name",
        status.alias("status"),
        "fetched_at",
        expr("IF(root IS NULL, NULL, text) AS text"),
    )


def find_unreadable_files(definitions: DataFrame) -> DataFrame:
    """Return the latest report and model files that fail to decode or parse, with a `reason`."""
    files_df = definitions.where(col("file_path").isin(REPORT_FILE, MODEL_FILE))
    latest_df = latest_per_key(files_df, ["item_id", "file_path"], ["fetched_at"])
    decoded_df = latest_df.withColumn("text", decode_payload("payload"))
    decode_errors = {
        "no_payload": "payload IS NULL",
        "not_base64": isnull("text") & decode_base64_payload("payload").isNull(),
        "not_utf8": "text IS NULL",
    }
    reason = coalesce(
        first_matching_label(decode_errors),
        exceeded_limit("text"),
        lit("not_a_json_object"),
    )
    return (
        with_parsed_json(decoded_df, "root", "text", "struct<>")
        .where("root IS NULL")
        .select(
            "item_id", "workspace_id", "file_path", "fetched_at", reason.alias("reason")
        )
    )
