"""Find near-duplicate embeddings using an inverted index of product-quantised vectors (IVF-PQ).

The index has two levels. Each distinct vector is assigned to the *region* (coarse cluster) of its
nearest centroid and probes a fixed number of regions. The task processing a region partitions it
into inverted lists, so the number of lists grows with the table, and a query probes only a subset.
Distance table lookups on the residual codes select candidates, which are verified by exact cosine
similarity. Indexed vectors are shuffled as codes and queries as one byte per dimension; only
candidates are fetched at full precision. The lookup accounts for both quantisation errors, so a
match can only be missed if its list is not probed.

Large duplicate groups need no pairwise comparison. Identical vectors are deduplicated and counted,
and vectors within half the threshold angle of a centroid (its *core*) are guaranteed to match.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    size,
)

from tenantlens.llm.batches import (
    to_list_array,
    flatten_lists,
    map_groups,
    slice_batches,
)
from tenantlens.llm.components import connected_components, find_local_roots
from tenantlens.llm.corpus import deterministic_uniform
from tenantlens.llm.quantiser import (
    Quantiser,
    fit_quantiser,
    build_inverted_lists,
    padded_width,
)
from tenantlens.operators.joins import lookup
from tenantlens.scratch import Scratch, materialize

SAMPLES_PER_REGION = 8
# Limit on indexed values (rows x dimensions) per lookup task. Queries get four times this limit.
MAX_LOOKUP_ENTRIES = 8 << 20

_LIST_KEY = ["cell", "part", "list"]
_QUERY_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-4
_INDEX_BATCH_BYTES = 1 << 20


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    num_probes: int = 10,
    sample_size: int = 16_384,
    list_rows: int = 256,
    stripe_rows: int = 4096,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (vec_id, embedding) row.

    Rows match if their double-precision cosine similarity is at least `threshold`; there are no
    false positives. `component_id` is the smallest vec_id in the connected component, and that row
    is marked `kept`. The quantiser is trained on at most `sample_size` distinct vectors. All
    distinct vectors are indexed, in lists of about `list_rows`, and each probes `num_probes`
    regions. `stripe_rows` bounds the work per exact comparison and does not affect the result.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match.
    Neither do rows with a null `vec_id`, which are kept with a null component. Vectors of different
    lengths never match. Repeated rows count as duplicates, and rows that share a `vec_id` share a
    component. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1.")
    is_valid = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
                AND forall(embedding, x -> abs(x) < double('inf'))"""
    sanitized = embeddings.selectExpr(
        "bigint(vec_id)", f"IF({is_valid}, embedding, NULL) AS embedding"
    )
    with Scratch(embeddings.sparkSession) as scratch:
        vectors = scratch.write(
            sanitized.where("embedding IS NOT NULL")
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
            .withColumn("row", monotonically_increasing_id())
        )
        id_mapping = scratch.write(
            lookup(sanitized, vectors, ["embedding"]).drop("embedding")
        )
        matches = vectors.selectExpr(
            "row", "node", "copies - 1 AS links", "node AS root"
        )
        if not vectors.isEmpty():
            quantiser_bc = _fit_and_broadcast_quantiser(vectors, threshold, sample_size)
            index = scratch.write(
                _build_index(vectors, quantiser_bc, threshold, num_probes)
            )
            candidates = scratch.write(
                _find_candidates(index, quantiser_bc, threshold, list_rows)
            )
            tiles = _tiles(candidates, _LIST_KEY, stripe_rows, stripe_rows)
            tiles_with_vectors = tiles.join(vectors, "row").join(
                index.select("row", "probes"), "row"
            )
            matches = matches.union(_build_core_edges(index))
            matches = matches.union(
                scratch.write(_rerank_candidates(tiles_with_vectors, threshold))
            )

        edges = matches.select("node", "root").union(
            id_mapping.select("vec_id", "node")
        )
        components = connected_components(edges, scratch).toDF("vec_id", "component")
        link_counts = matches.groupBy("row").agg(F.sum("links").alias("links"))
        return materialize(
            lookup(id_mapping, link_counts, ["row"])
            .join(components, "vec_id", "left")
            .selectExpr(
                "vec_id",
                "coalesce(links, 0) AS n_links",
                "coalesce(component, vec_id) AS component_id",
                "component IS NULL AS kept",
            )
        )


def _fit_and_broadcast_quantiser(
    vectors: DataFrame, threshold: float, sample_size: int
) -> Broadcast:
    count, dimensions = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    sample_key = deterministic_uniform("embedding")
    oversampled = vectors.select("embedding").where(
        sample_key * count < 2 * sample_size + 100
    )
    sample_df = oversampled.orderBy(sample_key).limit(sample_size)
    sample = _to_unit_vectors(
        sample_df.toArrow()["embedding"].combine_chunks(), padded_width(dimensions)
    )
    num_regions = max(1, min(math.isqrt(count) // 2, len(sample) // SAMPLES_PER_REGION))
    quantiser = fit_quantiser(sample, num_regions, threshold)
    return vectors.sparkSession.sparkContext.broadcast(tuple(quantiser))


def _to_matrix(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Zero-pad vectors to `width` and scale each by a power of two so squaring cannot overflow."""
    values, lengths = flatten_lists(embeddings)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.ListArray, width: int) -> np.ndarray:
    return _l2_normalize(_to_matrix(embeddings, width))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_index(
    vectors: DataFrame, quantiser_bc: Broadcast, threshold: float, num_probes: int
) -> DataFrame:
    """Compute each vector's regions to probe (its own first), PQ code and int8 `query`."""
    core_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = Quantiser(*quantiser_bc.value)
        for batch in slice_batches(batches, _INDEX_BATCH_BYTES):
            unit_vectors = _to_unit_vectors(
                batch["embedding"], quantiser.centroids.shape[1]
            )
            cosines = unit_vectors @ quantiser.centroids.T
            nearest = np.argsort(-cosines, axis=1)[:, :num_probes].astype(np.int32)
            codes, errors = quantiser.encode(unit_vectors, nearest[:, 0])
            quantised = np.rint(
                127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("row", "node", "copies")},
                    "length": batch["embedding"].value_lengths(),
                    "probes": to_list_array(
                        nearest.ravel(), [nearest.shape[1]] * len(batch)
                    ),
                    "core": cosines.max(axis=1) >= core_cosine,
                    "code": [code.tobytes() for code in codes],
                    "error": errors.astype(np.float32),
                    "query": [query.tobytes() for query in quantised.astype(np.int8)],
                    "query_error": np.linalg.norm(
                        _l2_normalize(quantised) - unit_vectors, axis=1
                    ).astype("f4"),
                }
            )

    schema = """row long, node long, copies long, length int, probes array<int>, core boolean,
        code binary, error float, query binary, query_error float"""
    return vectors.mapInArrow(encode_batches, schema)


def _build_core_edges(index: DataFrame) -> DataFrame:
    """Connect the vectors in each region's core, which must match by the triangle inequality."""
    cores = index.where("core").withColumn("region", col("probes")[0])
    keys = ["region", "length"]
    totals = cores.groupBy(*keys).agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return lookup(cores, totals, keys, "inner").selectExpr(
        "row", "node", "total - copies AS links", "root"
    )


def _find_candidates(
    index: DataFrame, quantiser_bc: Broadcast, threshold: float, list_rows: int
) -> DataFrame:
    """Select the members and queries of each inverted list that may match by approximate distance.

    Region n is split into cell 2n (non-core) and 2n + 1 (core). Core vectors skip their own cell.
    """

    def search_tiles(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantiser = Quantiser(*quantiser_bc.value)
        for group in groups:
            tile = group.sort_by("row")
            for list_id, indices in enumerate(
                _find_tile_candidates(tile, quantiser, threshold, list_rows)
            ):
                candidates = tile.select(["row", "is_member", "cell", "tile"]).take(
                    indices
                )
                candidates = candidates.rename_columns({"tile": "part"})
                yield candidates.append_column(
                    "list", pa.array(np.full(len(indices), list_id))
                )

    assigned = index.withColumn("home", expr("2 * probes[0] + int(core)"))
    members = assigned.selectExpr(
        "row", "home AS cell", "true AS is_member", "code", "error"
    )
    queries = (
        assigned.selectExpr(
            "*", "explode(flatten(transform(probes, n -> array(2 * n, 2 * n + 1))))"
        )
        .where("NOT (core AND col = home)")
        .selectExpr("row", "col", "false", "query", "query_error")
    )
    member_rows = math.ceil(
        MAX_LOOKUP_ENTRIES / Quantiser(*quantiser_bc.value).centroids.shape[1]
    )
    tiles = _tiles(
        members.union(queries),
        ["cell"],
        member_rows,
        4 * member_rows,
        has_few_keys=True,
    )
    schema = "row long, is_member boolean, cell int, part long, list long"
    return map_groups(tiles, ["cell", "tile"], search_tiles, schema)


def _find_tile_candidates(
    tile: pa.RecordBatch, quantiser: Quantiser, threshold: float, list_rows: int
) -> Iterator[np.ndarray]:
    """Yield the tile row indices of the candidate members and queries for each inverted list."""
    row_ids, is_member, errors = (
        tile[name].to_numpy(False) for name in ("row", "is_member", "error")
    )
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    if not len(members) or not len(queries):
        return
    codes, quantised = (
        np.frombuffer(b"".join(tile["code"].take(indices).to_pylist()), dtype).reshape(
            len(indices), -1
        )
        for indices, dtype in ((members, np.uint8), (queries, np.int8))
    )
    region = tile["cell"][0].as_py() // 2
    radius = math.sqrt(2 - 2 * threshold)

    def iter_query_batches(
        indices: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(indices), _QUERY_BATCH_SIZE):
            batch_indices = indices[start : start + _QUERY_BATCH_SIZE]
            yield queries[batch_indices], _l2_normalize(
                quantised[batch_indices].astype(np.float32)
            )

    centroid = quantiser.centroids[region]
    query_residuals = (
        unit_vectors - centroid
        for _, unit_vectors in iter_query_batches(np.arange(len(queries)))
    )
    for list_members, list_queries in build_inverted_lists(
        quantiser.residuals(codes), query_residuals, list_rows, radius
    ):
        is_candidate = np.zeros(len(list_members), bool)
        candidate_queries = []
        for query_batch, unit_vectors in iter_query_batches(list_queries):
            max_distance = (
                radius + errors[members[list_members], None] + errors[query_batch].max()
            )
            squared_distances = quantiser.squared_distances(
                codes[list_members], unit_vectors, region
            )
            in_range = squared_distances <= max_distance**2 + _ROUNDING_TOLERANCE
            in_range &= row_ids[members[list_members], None] != row_ids[query_batch]
            is_candidate |= in_range.any(axis=1)
            candidate_queries.append(query_batch[in_range.any(axis=0)])
        yield np.concatenate([members[list_members[is_candidate]], *candidate_queries])


def _tiles(
    df: DataFrame,
    keys: Sequence[str],
    member_rows: int,
    query_rows: int,
    has_few_keys: bool = False,
) -> DataFrame:
    """Hash each key's members and queries into stripes, with one `tile` per member/query stripe pair."""
    stripe_counts = df.groupBy(*keys).agg(
        expr(f"ceil(count_if(is_member) / {member_rows}) AS member_stripes"),
        expr(f"ceil(count_if(NOT is_member) / {query_rows}) AS query_stripes"),
    )
    stripe_counts = stripe_counts.where("member_stripes > 0 AND query_stripes > 0")
    hash_expr = f"xxhash64(row, {', '.join(keys)})"
    return (
        lookup(
            df,
            broadcast(stripe_counts) if has_few_keys else stripe_counts,
            keys,
            "inner",
        )
        .selectExpr(
            "*",
            f"pmod({hash_expr}, IF(is_member, member_stripes, query_stripes)) AS own",
            "explode(sequence(0L, IF(is_member, query_stripes, member_stripes) - 1)) AS other",
        )
        .selectExpr(
            *df.columns,
            "IF(is_member, own * query_stripes + other, other * query_stripes + own) AS tile",
        )
    )


def _rerank_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Verify candidates exactly and return each matched vector's link count and root per tile."""

    def rerank_tiles(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups:
            tile = group.sort_by("node")
            copies = tile["copies"].to_numpy()
            link_counts = np.zeros(len(tile), np.int64)
            roots = np.arange(len(tile))
            for members, queries in _find_tile_matches(tile, threshold):
                np.add.at(link_counts, members, copies[queries])
                np.add.at(link_counts, queries, copies[members])
                roots = find_local_roots(len(tile), roots[members], roots[queries])[
                    roots
                ]
            columns = [tile["row"], tile["node"], link_counts, tile["node"].take(roots)]
            yield pa.record_batch(
                columns, names=["row", "node", "links", "root"]
            ).filter(link_counts > 0)

    return map_groups(
        tiles,
        [*_LIST_KEY, "tile"],
        rerank_tiles,
        "row long, node long, links long, root long",
    )


def _find_tile_matches(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching members and queries. Only one tile emits each pair."""
    is_member = tile["is_member"].to_numpy(False)
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    lengths = tile["embedding"].value_lengths().to_numpy()
    vectors = _to_matrix(tile["embedding"], lengths.max())
    norms = np.linalg.norm(vectors, axis=1)
    row_ids = tile["row"].to_numpy()
    probes = flatten_lists(tile["probes"])[0].reshape(len(tile), -1)

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = queries[start : start + _QUERY_BATCH_SIZE]
        cosines = (
            vectors[members]
            @ vectors[query_batch].T
            / np.outer(norms[members], norms[query_batch])
        )
        # If the member also probes the query's region, the pair appears twice; keep one ordering.
        query_regions, region_indices = np.unique(
            probes[query_batch, 0], return_inverse=True
        )
        is_mutual = (probes[members, :, None] == query_regions).any(axis=1)[
            :, region_indices
        ]
        is_canonical = ~is_mutual | (row_ids[members, None] < row_ids[query_batch])
        is_match = (
            (cosines >= threshold)
            & is_canonical
            & (lengths[members, None] == lengths[query_batch])
        )
        member_indices, query_indices = np.nonzero(is_match)
        yield members[member_indices], query_batch[query_indices]
