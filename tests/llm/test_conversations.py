"""Test conversation repair against a brute-force reference. All turns are synthetic."""

import hashlib
import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tenantlens.llm import jobs
from tenantlens.llm.conversations import (
    EditCosts,
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from tenantlens.llm.edit_lattice import NUM_STATES, Layer, Edge, find_shortest_path
from tests.comparing import assert_rows, to_sorted_rows
from tests.llm.plain_repair import reference_report
from tests.llm.samples import CLASHING_NAMES

ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "agent", "", None]
EDGE_CASE_TURNS = [
    (1, None, None, None),
    (2, None, "user", "Second?"),
    (2, None, "assistant", "First."),
    (3, 5, "user", "Same."),
    (3, 5, "user", "Same."),
    (3, 9, "assistant", "Same."),
    (4, -3, "user", " \t\n\v\f\r"),
    (4, 2**40, "assistant", " "),
    (5, 0, "user", "long " * 400_000 + "? \n"),
    (5, 1, "assistant", "漢字。"),
    (6, 0, "system", "Alone."),
    (7, 0, "user", ""),
    (None, 0, "user", "Who?"),
    (None, 1, "user", "Who else?"),
    (None, 2, "assistant", "Nobody."),
]


def table(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def random_turns(conv_id, length):
    rng = random.Random(conv_id)
    for _ in range(length):
        text = f"Line {rng.randrange(length)}{rng.choice(['.', '!', '? ', ''])}"
        turn = rng.randrange(2 * length) or None
        yield conv_id, turn, rng.choice(ROLES), rng.choice([text] * 8 + ["", None])


@pytest.mark.parametrize("seed", range(5))
def test_finds_lexicographically_smallest_shortest_path(seed):
    rng = random.Random(seed)
    for _ in range(300):
        layers = [
            [
                Edge(
                    label, state, rng.randrange(NUM_STATES), rng.choice([0, 0, 1, 2, 5])
                )
                for state in range(NUM_STATES)
                for label in rng.sample("abc", rng.randint(1, 3))
            ]
            for _ in range(rng.randrange(7))
        ]
        start, end = rng.randrange(NUM_STATES), rng.randrange(NUM_STATES)
        paths = [(0, [], start)]
        for edges in layers:
            paths = [
                (cost + edge.cost, [*path, edge], edge.target)
                for cost, path, state in paths
                for edge in edges
                if edge.source == state
            ]
        best = min((path for path in paths if path[2] == end), default=[None, None])
        assert (
            find_shortest_path([Layer(edges) for edges in layers], start, end)
            == best[1]
        )


def test_edits_match_hand_computed_values(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 3, "user", "Hello to you"),
        (1, 4, "user", " "),
        (1, 6, "assistant", "Bye."),
    ]
    # Deleting the truncated turn ties on cost with keeping it after an insertion; D sorts first.
    assert repair_conversations(table(spark, rows)).first()[4:] == (
        2,
        1,
        1,
        1,
        3,
        9,
        "KKDDDK",
    )
    (part,) = repair_conversations(table(spark, rows), EditCosts(truncated=0)).collect()
    assert (part.cost, part.audit) == (8, "KKDIKDK")
    assert [tuple(turn) for turn in part.turns] == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hello?", "K"),
        (None, "assistant", "", "I"),
        (3, "user", "Hello to you", "K"),
        (6, "assistant", "Bye.", "K"),
    ]
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


def test_short_conversations_get_optimal_edit_scripts(spark):
    turn_templates = [
        *itertools.product(("system", "user", "assistant"), ("{}.", "{}")),
        ("user", ""),
    ]
    sequences = [
        sequence
        for size in range(1, 5)
        for sequence in itertools.product(turn_templates, repeat=size)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, sequence in enumerate(sequences[:399] + sequences[399::9])
        for turn, (role, text) in enumerate(sequence)
    ]
    assert_rows(
        build_repair_report(repair_conversations(table(spark, rows))),
        reference_report(rows),
    )


@pytest.mark.parametrize("part_rows", [4096, 7, 2])
def test_splitting_long_conversations_preserves_results(spark, part_rows):
    lengths = [*range(1, 17), 49, 60 if part_rows == 2 else 400]
    rows = [
        row
        for conv_id, size in enumerate(lengths, 10)
        for row in random_turns(conv_id, size)
    ]
    rows += EDGE_CASE_TURNS + [(8, 1, "user", "Again.")] * 50
    extra_columns = [
        *CLASHING_NAMES,
        "part",
        "place",
        "step",
        "length",
        "turns",
        "audit",
        "cost",
    ]
    turns = table(spark, rows).withColumns(dict.fromkeys(extra_columns, lit("extra")))
    parts = repair_conversations(turns, part_rows=part_rows, part_bytes=part_rows << 12)
    assert_rows(build_repair_report(parts), reference_report(rows))
    sizes = parts.selectExpr("conv_id", "length(replace(audit, 'I', ''))").collect()
    assert max(size for _, size in sizes) <= part_rows
    assert [size for conv_id, size in sizes if conv_id == 5] == (
        [2] if part_rows > 7 else [1, 1]
    )


def test_empty_input_returns_no_rows(spark):
    assert build_repair_report(repair_conversations(table(spark, []))).count() == 0


def test_job_report_matches_reference(spark, corpus_dir):
    rows = to_sorted_rows(pq.read_table(f"{corpus_dir}/conversations.parquet"))
    assert_rows(jobs.conversation_repairs(spark, corpus_dir), reference_report(rows))


def test_repaired_turns_are_numbered_across_parts_and_match_brute_force(spark):
    rng = random.Random(3)
    long_conversation_rows = [
        (conv_id, 3 * turn, rng.choice(ROLES), f"Line {rng.randrange(40)}.")
        for conv_id in (None, 99)
        for turn in range(10, 50)
    ]
    rows = EDGE_CASE_TURNS + long_conversation_rows
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    repaired = extract_repaired_turns(
        repair_conversations(turns, part_rows=8)
    ).collect()
    for conv_id, *_, audit, checksum in reference_report(rows):
        conv_turns = sorted(
            (row for row in repaired if row.conv_id == conv_id),
            key=lambda row: row.turn,
        )
        transcript = "\n".join(f"{row.role}:{row.text}" for row in conv_turns)
        assert [row.turn for row in conv_turns] == list(range(len(conv_turns)))
        assert "".join(row.edit for row in conv_turns) == audit.replace("D", "")
        assert hashlib.sha256(transcript.encode()).hexdigest() == checksum
    assert extract_repaired_turns(repair_conversations(turns.limit(0))).count() == 0


def test_repaired_conversations_record_turn_lineage(spark, tmp_path):
    rows = [(1, 4, "user", "Hi."), (1, 4, "user", "Hi."), (1, 7, "user", "Hello.")]
    rows += [(2, 1, "assistant", "Welcome.")]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    turns.write.parquet(str(tmp_path / "conversations.parquet"))
    expected = [(1, 0, "user", "Hi.", 4, "K"), (1, 1, "assistant", "Hello.", 7, "R")]
    expected += [(2, 0, "user", "", None, "I"), (2, 1, "assistant", "Welcome.", 1, "K")]
    assert_rows(jobs.repaired_conversations(spark, str(tmp_path)), expected)
