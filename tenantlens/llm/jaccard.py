"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A @ A.T contains all pairwise overlaps. A set of
n shingles needs an overlap of at least threshold * n to match. This bound prunes almost all of
the product with no false negatives:

1. Column blocks of A are used to count the shingles unique to each document. Documents with too
   many are pruned, and identical sets are deduplicated.
2. Prefix filtering: with shingles sorted by ascending frequency, two matching sets must share a
   shingle in their prefixes. Rows that share such a shingle form a row block, so boilerplate
   does not create blocks.
3. Row blocks are split into stripes of bounded size and multiplied tile by tile. Pairs whose
   overlap is below the bound for their set sizes are filtered out within the task.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    size,
    struct,
    when,
)

from tenantlens.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    map_groups,
    run_starts,
    slice_batches,
)
from tenantlens.llm.components import connected_components, find_local_roots
from tenantlens.llm.corpus import temp_column_name
from tenantlens.llm.shingles import overlap_counts, shingle_sets
from tenantlens.operators.joins import lookup
from tenantlens.scratch import Scratch, materialize

MIN_COLUMN_BLOCKS = 256
# Per-row shingle budget used to size stripes. Smaller sets are rounded up to this size.
SHINGLES_PER_ROW = 512

# For narrow tables that grow with the corpus. Also avoids sorting the joined texts or sets.
_SHUFFLE_JOIN_HINT = "shuffle_hash"


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their `shingle_words`-word shingles have Jaccard similarity >= `percent` %.

    `stripe_rows` limits the work per tile and does not affect the result.
    """

    percent: int = 75
    shingle_words: int = 5
    stripe_rows: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.stripe_rows) < 1:
            raise ValueError(
                "percent must be 1 to 100, and the other settings positive."
            )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the lowest connected doc_id).

    A large block is first multiplied with its first stripe only. Rows connected by that pass are
    not compared with each other, so a large group of near-duplicates takes linear time.

    Texts are never truncated. Texts that are null or have no words match nothing. Rows with a null
    `doc_id` also match nothing and get a null component. Rows with the same `doc_id` share a
    component even if their texts differ. Empty input gives empty output; other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        documents, sets, members = _build_candidate_blocks(docs, config, scratch)
        striped = _assign_stripes(members.withColumn("open", lit(True)), config)
        first_pass = striped.withColumn("open_stripes", lit(1))
        forest = scratch.write(_build_spanning_forest(first_pass, sets, config))
        unresolved = scratch.write(
            _assign_stripes(_find_unresolved_members(striped, forest), config)
        )
        if not unresolved.isEmpty():
            forest = forest.union(
                scratch.write(_build_spanning_forest(unresolved, sets, config))
            )

        edges = forest.select("node", "root").union(_copies(documents, sets))
        components = connected_components(edges, scratch)
        return materialize(
            documents.join(
                components.toDF("doc_id", "component"), "doc_id", "left"
            ).select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
            )
        )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs as (doc_id, other_id, jaccard), with the lower id first.

    Documents with identical sets are paired only with the lowest id among them, which represents
    them in all other pairs. Edge cases are handled as in `find_near_duplicate_groups`.
    """

    def find_tile_pairs(tile: pa.RecordBatch) -> pa.RecordBatch:
        src, dst, jaccard = _find_tile_edges(tile, config.percent)
        nodes = tile["node"].to_numpy()
        return pa.record_batch(
            {"doc_id": nodes[src], "node": nodes[dst], "jaccard": jaccard}
        )

    with Scratch(docs.sparkSession) as scratch:
        documents, sets, members = _build_candidate_blocks(docs, config, scratch)
        striped = _assign_stripes(members.withColumn("open", lit(True)), config)
        edges = _map_tiles(
            striped, sets, find_tile_pairs, "doc_id long, node long, jaccard double"
        )
        return materialize(
            edges.union(_copies(documents, sets).withColumn("jaccard", lit(1.0)))
            .where("doc_id != node")
            .selectExpr(
                "least(doc_id, node) AS doc_id",
                "greatest(doc_id, node) AS other_id",
                "jaccard",
            )
            .distinct()
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each near-duplicate group, ordered by `doc_id` and then `text`.

    All columns are preserved. Rows with a null `doc_id` belong to no group and are always kept.
    """
    representatives = find_near_duplicate_groups(docs, config).where(
        "doc_id = component_id"
    )
    temp_col = temp_column_name(docs)
    return (
        docs.join(
            representatives.select(col("doc_id").alias(temp_col)),
            expr(f"doc_id = {temp_col}"),
            "semi",
        )
        .withColumn(
            temp_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .where(col(temp_col) == 1)
        .drop(temp_col)
        .union(docs.where("doc_id IS NULL"))
    )


def _build_candidate_blocks(
    docs: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents, the distinct candidate sets, and the sets' row block assignments."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    unshared = scratch.write(
        _count_unshared_shingles(texts.where("doc_id IS NOT NULL"), config)
    )
    texts_with_counts = texts.join(unshared.hint(_SHUFFLE_JOIN_HINT), "doc_id", "left")
    documents = scratch.write(_prefilter_candidates(texts_with_counts, config))
    sets = scratch.write(
        documents.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), first("shingles").alias("shingles"))
        .withColumn("row", monotonically_increasing_id())
    )
    return (
        documents.drop("shingles"),
        sets,
        scratch.write(_assign_row_blocks(sets, config.percent)),
    )


def _copies(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """Map each candidate document to the `node` that represents its shingle set."""
    candidates = documents.where("digest IS NOT NULL")
    return lookup(candidates, sets, ["digest"], "inner").select("doc_id", "node")


def _prefix_hashes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Drop a set's k highest hashes, where k is 4/5 of its required overlap.

    The prefixes of two matching sets still share the remaining 1/5 of that overlap.
    """
    return shingles[: len(shingles) - len(shingles) * percent * 4 // 500]


def build_column_blocks(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Partition the texts' `_prefix_hashes` into blocks, as lists of `shingles` and `owners`.

    A shingle seen twice in a batch is known to be shared, so its owners are not needed. It is
    emitted once, in the `common` list, which prevents skew from boilerplate. An unshared shingle
    is always emitted with its owner, even if a retried task splits its batches differently.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(
        MIN_COLUMN_BLOCKS, 4 * num_partitions, math.ceil(text_bytes / SLICE_BYTES)
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        emitted = np.array([], np.int64)
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            sets = [_prefix_hashes(shingles, config.percent) for shingles in sets]
            owners = np.repeat(
                batch["doc_id"].to_numpy(), [len(shingles) for shingles in sets]
            )
            shingles = np.concatenate(sets)
            distinct, inverse, counts = np.unique(
                np.append(shingles, emitted), return_inverse=True, return_counts=True
            )
            is_unique = counts[inverse[: len(shingles)]] == 1
            is_new = counts > 1
            is_new[inverse[len(shingles) :]] = False
            emitted, common, shingles = (
                distinct[counts > 1],
                distinct[is_new],
                shingles[is_unique],
            )
            yield _pack_blocks(
                (
                    shingles % num_blocks,
                    {"shingles": shingles, "owners": owners[is_unique]},
                ),
                (common % num_blocks, {"common": common}),
            )

    list_cols = ("shingles", "owners", "common")
    return texts.mapInArrow(
        partition_shingles,
        "block long, " + ", ".join(f"{n} array<long>" for n in list_cols),
    )


def _count_unshared_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count each document's `_prefix_hashes` found in no other prefix. Duplicate doc_ids get 0."""

    def count_unshared(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            shingles, owners, common = (
                column.flatten().to_numpy() for column in block.columns[1:]
            )
            entries = np.concatenate([shingles, common])
            _, inverse, counts = np.unique(
                entries, return_inverse=True, return_counts=True
            )
            doc_counts = np.unique(
                owners[counts[inverse[: len(owners)]] == 1], return_counts=True
            )
            yield pa.record_batch(list(doc_counts), ["doc_id", "unshared"])

    column_blocks = build_column_blocks(texts, config)
    return (
        map_groups(
            column_blocks, ["block"], count_unshared, "doc_id long, unshared long"
        )
        .union(texts.select("doc_id", lit(0)))
        .groupBy("doc_id")
        .agg(expr("IF(count_if(unshared = 0) = 1, sum(unshared), 0) AS unshared"))
    )


def _pack_blocks(*tables: tuple[np.ndarray, dict[str, np.ndarray]]) -> pa.RecordBatch:
    """Group each table's entries by block id, returning one row of list columns per block."""
    sorted_ids = np.sort(np.concatenate([block_ids for block_ids, _ in tables]))
    columns = {"block": sorted_ids[run_starts(sorted_ids)]}
    for block_ids, table in tables:
        order = np.argsort(
            block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))),
            kind="stable",
        )
        sizes = np.diff(
            np.searchsorted(block_ids[order], columns["block"]), append=len(block_ids)
        )
        columns |= {
            name: to_list_array(values[order], sizes) for name, values in table.items()
        }
    return pa.record_batch(columns)


def _prefilter_candidates(
    texts_with_counts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each row's set size, plus its set and digest if it shares enough shingles to match."""

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            prefix_sizes = np.array(
                [len(_prefix_hashes(s, config.percent)) for s in sets]
            )
            shared = (
                prefix_sizes
                - batch["unshared"].fill_null(prefix_sizes.max()).to_numpy()
            )
            is_candidate = (sizes > 0) & (500 * shared >= config.percent * sizes)
            candidates = [
                s if keep else None for s, keep in zip(sets, is_candidate, strict=True)
            ]
            digests = [
                None if s is None else xxhash.xxh3_128_digest(s) for s in candidates
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": pa.array(candidates, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, shingles array<long>"
    return texts_with_counts.mapInArrow(prefilter, schema)


def _assign_row_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set to its row blocks, returning (block, row, size).

    A shingle's block id is the lowest row that contains it, so a group of near-duplicates maps to
    only a few blocks. A set is assigned to a shingle's block if that shingle and the ones after
    it, in ascending frequency order, are enough to reach the required overlap.
    """
    entries = sets.select("row", size("shingles").alias("size"), explode("shingles"))
    shingle_stats = entries.groupBy("col").agg(
        count("*").alias("uses"), F.min("row").alias("block")
    )
    frequency_window = Window.partitionBy("row").orderBy(desc("uses"), "block")
    return (
        lookup(entries, shingle_stats.where("uses > 1"), ["col"], "inner")
        .groupBy("row", "size", "uses", "block")
        .count()
        .withColumn("onward", F.sum("count").over(frequency_window))
        .where(100 * col("onward") >= percent * col("size").cast("long"))
        .select("block", "row", "size")
        .distinct()
    )


def _assign_stripes(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash each member to a `stripe` of its block, placing `open` members in the first stripes."""

    def count_stripes(condition: Column) -> Column:
        load = when(condition, greatest("size", lit(SHINGLES_PER_ROW))).otherwise(0)
        return ceil(F.sum(load) / (config.stripe_rows * SHINGLES_PER_ROW))

    blocks = (
        members.groupBy("block")
        .agg(
            count("*").alias("rows"),
            count_stripes(col("open")).alias("open_stripes"),
            count_stripes(~col("open")).alias("other_stripes"),
        )
        .where("rows > 1 AND open_stripes > 0")
    )
    return lookup(members, blocks, ["block"], "inner").selectExpr(
        "block",
        "row",
        "size",
        "open_stripes",
        "open_stripes + other_stripes AS stripes",
        """IF(open, pmod(xxhash64(row), open_stripes),
              open_stripes + pmod(xxhash64(row), other_stripes)) AS stripe""",
    )


def _find_unresolved_members(striped: DataFrame, forest: DataFrame) -> DataFrame:
    """Return members of multi-stripe blocks, marked `open` if outside the block's largest tree."""
    tree_sizes = forest.groupBy("block", "root").count()
    largest = tree_sizes.groupBy("block").agg(
        F.max(struct("count", "root")).root.alias("main_root")
    )
    resolved = lookup(forest, largest, ["block"], "inner").where("root = main_root")
    return (
        striped.where("stripes > 1")
        .join(resolved, ["block", "row"], "left")
        .select("block", "row", "size", isnull("root").alias("open"))
    )


def _map_tiles(
    striped: DataFrame,
    sets: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to each tile: the sets of an open stripe `low` and a stripe `high` >= `low`."""
    max_paired_stripe = "IF(stripe < open_stripes, stripes, open_stripes) - 1"
    tiles = (
        striped.selectExpr(
            "block", "row", "stripe", f"explode(sequence(0L, {max_paired_stripe}))"
        )
        .selectExpr("*", "least(stripe, col) AS low", "greatest(stripe, col) AS high")
        .hint(_SHUFFLE_JOIN_HINT)
        .join(sets, "row")
        .select("block", "low", "high", "stripe", "row", "node", "shingles")
    )
    sort_keys = [("stripe", "ascending"), ("node", "ascending")]
    return map_groups(
        tiles,
        ["block", "low", "high"],
        lambda groups: (func(tile.sort_by(sort_keys)) for tile in groups),
        schema,
    )


def _build_spanning_forest(
    striped: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each matched row to the first node of its connected component within each tile."""

    def find_tile_roots(tile: pa.RecordBatch) -> pa.RecordBatch:
        src, dst, _ = _find_tile_edges(tile, config.percent)
        roots = tile["node"].take(find_local_roots(len(tile), src, dst))
        has_edge = np.bincount(np.append(src, dst), minlength=len(tile)) > 0
        return (
            tile.select(["block", "row", "node"])
            .append_column("root", roots)
            .filter(has_edge)
        )

    return _map_tiles(
        striped, sets, find_tile_roots, "block long, row long, node long, root long"
    )


def _find_tile_edges(
    tile: pa.RecordBatch, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two row indices and the Jaccard similarity of each matching pair in the tile."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    split = np.count_nonzero(tile["stripe"].to_numpy() == low)
    offset = 0 if low == high else split
    left = tile["shingles"][:split]
    right = tile["shingles"][offset:]
    overlaps = overlap_counts(left, right)
    unions = (
        np.add.outer(*(side.value_lengths().to_numpy() for side in (left, right)))
        - overlaps
    )
    is_match = 100 * overlaps >= percent * unions
    src, dst = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    return src, dst + offset, overlaps[src, dst] / unions[src, dst]
