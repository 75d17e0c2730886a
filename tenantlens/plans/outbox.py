"""Shared plan helpers for checking request status and writing accepted requests to an outbox."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from tenantlens.functions.expressions import ColumnOrName, as_column
from tenantlens.sinks.store import TableStore

ACCEPTED_CONDITION = "status = 'ok'"


def if_accepted(value: ColumnOrName) -> Column:
    """Return `value` for accepted requests and null for rejected ones."""
    return when(expr(ACCEPTED_CONDITION), as_column(value))


def write_plan_and_outbox(
    store: TableStore,
    name: str,
    plan: DataFrame,
    outbox_cols: Sequence[str],
    scope_ids: DataFrame | None,
    accepted: str = ACCEPTED_CONDITION,
) -> DataFrame:
    """Write `<name>_plan`, then write the `outbox_cols` of its accepted rows to `<name>_outbox`.

    `scope_ids` holds the request or model IDs covered by this run. Rows for other IDs are
    preserved, since their calls may not have been sent yet. Returns this run's stored plan.
    """
    stored_plan = store.publish(f"{name}_plan", plan, scope_ids)
    store.publish(
        f"{name}_outbox", stored_plan.where(accepted).select(*outbox_cols), scope_ids
    )
    return stored_plan
