"""Repair conversation structure with a minimum-cost sequence of edits.

A conversation is well formed if it is empty, or if after at most one system turn the user and the
assistant alternate, the user first and the assistant last. Roles are compared by first letter. The
edits are Keep, Rerole, Delete and Insert, and the `audit` string lists their initials in order. A
node of the edit lattice is a position in the conversation plus a state for the previous role;
`edit_lattice` runs a bidirectional search over these nodes.

Long conversations are never loaded into a single task. They are split into parts, each part is
summarized by its minimum-cost state transitions, and the same search over those summaries selects
the start and end state of each part.
"""

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tenantlens.llm.batches import limit_arrow_batch_size, slice_batches
from tenantlens.llm.edit_lattice import (
    Layer,
    Edge,
    find_shortest_path,
    passages,
    collapse_layers,
)
from tenantlens.operators.joins import lookup
from tenantlens.operators.ordering import with_row_number
from tenantlens.scratch import materialize

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_VALID_ROLE_PAIRS = ("su", "ua", "au")

# States: outside a conversation, after a system turn, after a user turn, after an assistant turn.
_OUTSIDE, _BRIEFED, _ASKED, _ANSWERED = range(4)
_STATE_TRANSITIONS = {
    _OUTSIDE: {"s": _BRIEFED, "u": _ASKED},
    _BRIEFED: {"u": _ASKED},
    _ASKED: {"a": _ANSWERED},
    _ANSWERED: {"u": _ASKED},
}

_PART_KEY = ["key", "part"]
_TRANSITION_SUMMARY_TYPE = "array<array<long>>"
_REPAIR_SCHEMA = (
    "turns array<struct<turn: long, role: string, text: string, edit: string>>, "
    + "".join(f"{name} long, " for name in COUNT_COLUMNS)
    + "audit string"
)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for a truncated turn that is not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert - 1, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_rows: int = 4096,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Repair (conv_id, turn, role, text) rows and return one row per conversation `part`.

    Each part has its repaired `turns`, its `audit` and the `COUNT_COLUMNS`, which describe the
    input and can be summed across parts. A conversation stays in part 0, with `is_whole` set,
    unless it may exceed `part_rows` or `part_bytes`. Splitting does not affect the result. Cost
    ties are broken by the audit that sorts first in ASCII order.

    A row's fault is the first that applies: blank, duplicate (of an earlier role and text) or
    truncated (not ending in `.`, `!` or `?`). Blank and duplicate rows are deleted, which also
    deduplicates repeated input rows. `gaps` counts missing turn numbers, and `illegal` counts
    invalid role transitions between adjacent turns.

    Rows are ordered by turn (nulls first), then role and text. A null role or text becomes a
    single space, and rows with a null conv_id form one conversation. Text is never split or
    shortened. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    if part_rows < 2:
        raise ValueError("A part must be able to hold two rows.")
    limit_arrow_batch_size(turns.sparkSession)
    keyed_turns = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("key"),
        col("turn").cast("long"),
        *(_sanitize_string(name).alias(name) for name in ("role", "text")),
    )
    oversized = materialize(
        keyed_turns.groupBy("key")
        .agg(
            count("*").alias("length"), F.max(octet_length("text") + 1).alias("widest")
        )
        .withColumn(
            "step", expr(f"greatest(1, least({part_rows}, {part_bytes} DIV widest))")
        )
        .where("length > step")
    )
    max_parts = oversized.agg(expr("max(ceil(length / step))")).first()[0]
    if max_parts is None:
        return _repair_unsplit(keyed_turns, costs)
    repaired_unsplit = _repair_unsplit(
        lookup(keyed_turns, oversized, ["key"], "left_anti"), costs
    )
    parts = _split_into_parts(lookup(keyed_turns, oversized, ["key"], "inner"))
    return repaired_unsplit.unionByName(
        _repair_parts(parts, costs, max_parts, part_rows)
    )


def extract_repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode repaired parts into (conv_id, turn, role, text, source_turn, edit) rows.

    Turns are renumbered consecutively from 0. `edit` is K, R or I, and inserted turns have a null
    `source_turn`. A conversation whose turns were all deleted has no rows. Unsplit conversations
    are numbered without a shuffle; only split ones need a range sort.
    """
    turns = parts.selectExpr(
        "conv_id", "part", "is_whole", "posexplode(turns) AS (pos, said)"
    )
    unsplit_turns = turns.where("is_whole").withColumn("place", col("pos") + 1)
    split_turns = with_row_number(
        turns.where("NOT is_whole"), ["conv_id"], ["part", "pos"], "place"
    )
    return unsplit_turns.unionByName(split_turns).selectExpr(
        "conv_id",
        "place - 1 AS turn",
        "said.role",
        "said.text",
        "said.turn AS source_turn",
        "said.edit",
    )


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Return one row per conversation with its `COUNT_COLUMNS`, `audit` and `repaired_sha256`.

    The checksum covers one `role:text` line per turn. It must be computed sequentially, so the
    parts of a split conversation are streamed through one task, which buffers only the audit.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn.role, turn.text))
    checksum = sha2(array_join(lines, "\n"), 256).alias("repaired_sha256")
    unsplit_report = parts.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", checksum
    )
    schema = to_arrow_schema(unsplit_report.schema)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            totals, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                "",
            )
            for part in conv_parts:
                totals = {name: total + part[name] for name, total in totals.items()}
                audits.append(part["audit"])
                for line in part["lines"]:
                    digest.update((separator + line).encode())
                    separator = "\n"
            totals |= {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, **totals}], schema)

    split_parts = parts.where("NOT is_whole").withColumn("lines", lines).drop("turns")
    sorted_parts = split_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return unsplit_report.unionByName(
        sorted_parts.mapInArrow(merge_parts, unsplit_report.schema)
    )


def _sanitize_string(column_name: str) -> Column:
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit(" ")))


def _repair_unsplit(turns: DataFrame, costs: EditCosts) -> DataFrame:
    turn = struct("turn", "role", "text", lit(False).alias("said_before"))
    parts = turns.groupBy("key").agg(sort_array(collect_list(turn)).alias("turns"))
    constants = {"part": 0, "is_last": True, "start": _OUTSIDE, "end": _OUTSIDE}
    parts = parts.withColumns({name: lit(value) for name, value in constants.items()})
    null_turn = lit(None).cast("struct<turn: long, role: string>")
    return _apply_repair(parts.withColumn("before", null_turn), costs, is_whole=True)


def _repair_parts(
    parts: DataFrame, costs: EditCosts, max_parts: int, fan_in: int
) -> DataFrame:
    parts = materialize(parts)
    editor = _TurnEditor(costs)
    summarize_udf = _make_batched_udf(
        lambda *part: passages(editor.layers(*part)), _TRANSITION_SUMMARY_TYPE
    )
    summaries = parts.select(
        *_PART_KEY, summarize_udf("turns", "is_last").alias("passages")
    )
    boundary_states = _resolve_boundary_states(summaries, max_parts, fan_in)
    return _apply_repair(
        parts.hint("merge").join(boundary_states, _PART_KEY), costs, is_whole=False
    )


def _apply_repair(parts: DataFrame, costs: EditCosts, is_whole: bool) -> DataFrame:
    repair = _make_batched_udf(_TurnEditor(costs).repair, _REPAIR_SCHEMA)(
        "turns", "is_last", "before", "start", "end"
    )
    return parts.withColumn("repair", repair).select(
        "key.conv_id",
        col("part").cast("long"),
        lit(is_whole).alias("is_whole"),
        "repair.*",
    )


def _split_into_parts(turns: DataFrame) -> DataFrame:
    """Split into parts of `step` rows, flag duplicates, and add the preceding row as `before`."""
    # Break ties by source partition so the sort can spread identical rows across tasks.
    with_origin = turns.withColumn("origin", spark_partition_id())
    numbered = with_row_number(
        with_origin, ["key"], ["turn", "role", "text", "origin"], "place"
    ).withColumns(
        {"part": expr("(place - 1) DIV step"), "digest": unhex(sha2("text", 256))}
    )
    first_occurrences = numbered.groupBy("key", "role", "digest").agg(
        F.min("place").alias("place")
    )
    first_occurrences = first_occurrences.select(
        "key", "place", lit(False).alias("said_before")
    )
    turn = expr(
        "struct(place, turn, role, text, nvl(said_before, true) AS said_before)"
    )
    parts = (
        numbered.join(first_occurrences, ["key", "place"], "left")
        .groupBy(*_PART_KEY)
        .agg(
            sort_array(collect_list(turn)).alias("turns"),
            expr("max(place = length) AS is_last"),
        )
    )
    boundary_turns = numbered.where("place % step = 0")
    boundary_turns = boundary_turns.selectExpr(
        "key", "part + 1 AS part", "struct(turn, role) AS before"
    )
    return parts.join(boundary_turns, _PART_KEY, "left")


def _resolve_boundary_states(
    summaries: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Find each part's optimal `start` and `end` states by recursively merging `fan_in` parts."""
    if max_parts == 1:
        return summaries.selectExpr(
            *_PART_KEY, f"{_OUTSIDE} AS start", f"{_OUTSIDE} AS end"
        )

    def resolve_member_states(
        members: list, start: int, end: int
    ) -> list[tuple[int, int]]:
        path = find_shortest_path(
            [collapse_layers(member) for member in members], start, end
        )
        return [(edge.source, edge.target) for edge in path]

    merge_udf = _make_batched_udf(
        lambda members: passages([collapse_layers(member) for member in members]),
        _TRANSITION_SUMMARY_TYPE,
    )
    resolve_udf = _make_batched_udf(
        resolve_member_states, "array<struct<start: int, end: int>>"
    )
    members = sort_array(collect_list(struct("part", "passages")))["passages"]
    groups = summaries.groupBy("key", expr(f"part DIV {fan_in}")).agg(members)
    groups = materialize(groups.toDF(*_PART_KEY, "members"))
    merged = groups.select(*_PART_KEY, merge_udf("members").alias("passages"))
    return (
        groups.join(
            _resolve_boundary_states(merged, math.ceil(max_parts / fan_in), fan_in),
            _PART_KEY,
        )
        .select(*_PART_KEY, posexplode(resolve_udf("members", "start", "end")))
        .selectExpr("key", f"part * {fan_in} + pos AS part", "col.*")
    )


def _make_batched_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap a row-wise `function` in an Arrow UDF that receives rows in batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(function, *(column.to_pylist() for column in columns)), arrow_type
        )

    return arrow_udf(apply, result_type)


class _TurnEditor:
    """Builds the edit lattice for a part and applies the edits on its shortest path."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._layers: dict[tuple[str, str | None], Layer] = {}
        self._inserts = [
            Edge(
                "I",
                state,
                transitions[_expected_role(state)[0]],
                costs.insert,
                advances=False,
            )
            for state, transitions in _STATE_TRANSITIONS.items()
        ]
        terminal_edges = [
            Edge("", state, _OUTSIDE, 0) for state in (_OUTSIDE, _ANSWERED)
        ]
        self._ending = Layer(self._inserts + terminal_edges)

    def layers(self, turns: Sequence[dict], is_last: bool) -> list[Layer]:
        initials = (turn["role"][:1] for turn in turns)
        return [
            *map(self._layer, initials, _detect_faults(turns)),
            *[self._ending] * is_last,
        ]

    def repair(
        self,
        turns: Sequence[dict],
        is_last: bool,
        previous_turn: dict | None,
        start: int,
        end: int,
    ) -> dict:
        path = find_shortest_path(self.layers(turns, is_last), start, end)
        turn_iter, repaired = iter(turns), []
        for edge in filter(lambda edge: edge.label, path):
            turn = next(turn_iter) if edge.advances else {"turn": None, "text": ""}
            if edge.label != "D":
                role = (
                    turn["role"] if edge.label == "K" else _expected_role(edge.source)
                )
                repaired.append((turn["turn"], role, turn["text"], edge.label))
        input_turns = [previous_turn, *turns] if previous_turn else turns
        turn_numbers = [
            turn["turn"] for turn in input_turns if turn["turn"] is not None
        ]
        initials = [turn["role"][:1] for turn in input_turns]
        faults = list(_detect_faults(turns))
        return {
            "turns": repaired,
            "gaps": sum(
                max(0, current - previous - 1)
                for previous, current in pairwise(turn_numbers)
            ),
            **{
                fault: faults.count(fault)
                for fault in ("blank", "duplicate", "truncated")
            },
            "illegal": sum(
                "".join(pair) not in _VALID_ROLE_PAIRS for pair in pairwise(initials)
            ),
            "cost": sum(edge.cost for edge in path),
            "audit": "".join(edge.label for edge in path),
        }

    def _layer(self, initial: str, fault: str | None) -> Layer:
        if (initial, fault) not in self._layers:
            self._layers[initial, fault] = Layer(
                [*self._inserts, *self._edits(initial, fault)]
            )
        return self._layers[initial, fault]

    def _edits(self, initial: str, fault: str | None) -> Iterator[Edge]:
        penalty = self._costs.truncated if fault else 0
        for state, transitions in _STATE_TRANSITIONS.items():
            yield Edge("D", state, state, self._costs.delete)
            if fault not in ("blank", "duplicate"):
                if initial in transitions:
                    yield Edge("K", state, transitions[initial], penalty)
                yield Edge(
                    "R",
                    state,
                    transitions[_expected_role(state)[0]],
                    self._costs.rerole + penalty,
                )


def _expected_role(state: int) -> str:
    return "assistant" if state == _ASKED else "user"


def _detect_faults(turns: Sequence[dict]) -> Iterator[str | None]:
    seen = set()
    for turn in turns:
        last_char = turn["text"].rstrip(_WHITE_SPACE)[-1:]
        if not last_char:
            yield "blank"
        elif turn["said_before"] or (turn["role"], turn["text"]) in seen:
            yield "duplicate"
        else:
            yield None if last_char in ".!?" else "truncated"
        seen.add((turn["role"], turn["text"]))
