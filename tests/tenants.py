"""Builders for small test tenants. All names, addresses and malformed text are synthetic."""

import base64
import json
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenantlens.sources.schemas import TABLES

SALES_TABLES = {
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": """c_custkey bigint, c_name string, c_nationkey int, c_acctbal double,
        c_mktsegment string""",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int",
    "part": "p_partkey bigint, p_type string",
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_quantity double,
        l_extendedprice double, l_discount double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz""",
}


def write_tenant(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every table to `folder`. Omitted tables are empty and omitted columns are null."""
    for name in TABLES | SALES_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_rows(file: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the schema of `table`."""
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _arrow_schema(table)), file)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the start of the collection period."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def payload(document: object) -> str:
    """Base64-encode a document or JSON string to match the service's payload format."""
    text = (
        document
        if isinstance(document, str)
        else json.dumps(document, ensure_ascii=False)
    )
    return base64.b64encode(text.encode()).decode()


def make_fetch(
    item_id: str, second: float, content: str | None, file_path: str = "report.json"
) -> dict:
    """Build an item_definitions row."""
    return {
        "item_id": item_id,
        "workspace_id": "w1",
        "file_path": file_path,
        "fetched_at": timestamp_at(second),
        "payload": content,
        "payload_type": "InlineBase64",
    }


def item(
    item_id: str, item_type: str, name: str, workspace_id: str = "w1", **overrides
) -> dict:
    """Build a workspace_items row."""
    return {
        "item_id": item_id,
        "item_type": item_type,
        "display_name": name,
        "workspace_id": workspace_id,
        **overrides,
    }


def workspace(workspace_id: str, name: str, capacity_id: str | None = None) -> dict:
    """Build a workspaces row."""
    return {
        "workspace_id": workspace_id,
        "workspace_name": name,
        "capacity_id": capacity_id,
    }


def make_request(request_id: int, second: float, job_name: str, **job_args) -> dict:
    """Build a job_requests row."""
    return {
        "request_id": request_id,
        "requested_at": timestamp_at(second),
        "job_name": job_name,
        "workspace_id": "w1",
        **job_args,
    }


def make_response(
    response_id: int, endpoint: str, resource_id: str | None, body: object
) -> dict:
    """Build a service_responses row with HTTP status 200."""
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "resource_id": resource_id,
        "fetched_at": timestamp_at(response_id),
        "http_status": 200,
        "response_body": body if isinstance(body, str | None) else json.dumps(body),
    }


def make_poll(refresh_id: str, second: float, status: str | None, **overrides) -> dict:
    """Build a refresh_polls row."""
    return {
        "refresh_id": refresh_id,
        "model_id": "m1",
        "refresh_type": "full",
        "started_at": timestamp_at(0),
        "polled_at": timestamp_at(second),
        "refresh_status": status,
        "received_at": timestamp_at(second),
        **overrides,
    }


def make_storage_column(model_id: str, table: str, column: str, **overrides) -> dict:
    """Build a storage_columns row. The column is resident by default."""
    return {
        "model_id": model_id,
        "dimension_name": table,
        "measure_group_name": table,
        "attribute_name": column,
        "column_type": "BASIC_DATA",
        "isrownumber": False,
        "dictionary_isresident": True,
        **overrides,
    }


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated names in `columns`."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL((TABLES | SALES_TABLES)[table]))
