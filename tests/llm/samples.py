"""Synthetic test documents and brute-force reference helpers."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

# Output and intermediate column names used by the operators, plus some that need quoting.
CLASHING_NAMES = (
    "id version offset data row node root block stripe shard slot size score ids words word count "
    "key range kept rate copies posteriors n_tokens n_words lang_pred pii_spans redacted_text "
    "spans removed_spans kept_bytes component_id digest col pos domain document _ a.b"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnorstué", k=rng.randint(1, 9)))
        for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c "),
    (4, "x"),
    (5, random_text(5, 40_000)),
    (6, random_text(6, 90)),
    (6, random_text(6, 90)),
    (7, random_text(7, 80)),
    (7, random_text(8, 70)),
    (None, random_text(9, 75)),
    (None, None),
    (-1, random_text(10, 75)),
    (8, "a" * 70_000),
    (9, "Ünï cödé 漢字　テスト 🙂 \x00 İß   it's  <|endoftext|>\n\n 12½ \U00011f04x"),
    (2**62, "one two three one two three one two three"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a documents table from (doc_id, text) rows; `clashing` adds CLASHING_NAMES columns."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    docs = docs.withColumns(
        {
            "lang": when(col("doc_id") % 3 > 0, "en"),
            "source": lit(None).cast("string"),
            "n_chars": length("text").cast("long"),
        }
    )
    return (
        docs.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))
        if clashing
        else docs
    )


def plain_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
