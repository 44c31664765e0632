"""Approximate nearest neighbour (ANN) search by Euclidean distance.

A random-projection forest is fitted on a bounded sample, and every vector is indexed in one leaf of each tree. Each
query searches the forest for its most promising leaves, is co-partitioned with the vectors in those leaves, and
reranks them by exact distance. The number of leaves to visit is tuned on the data against brute-force results.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from adtally.llm import ragged
from adtally.llm.projection_forest import Forest
from adtally.llm.runtime import prepare_session, checkpoint_to_storage
from adtally.operators.frames import aggregate
from adtally.operators.joins import lookup_join
from adtally.operators.ranking import top_per_group

PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
MAX_DISTANCES_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class SearchSettings:
    """Parameters for building and searching the index.

    The trees are fitted on ``sample_size`` vectors, and ``trial_queries`` queries are used to tune the number of leaf
    visits for the target ``recall``.

    Leaves hold about ``leaf_size`` vectors if the sample is large enough to split that far. Trees grow by up to one
    extra level per dimension to keep the average leaf within ``vectors_per_task``. A leaf that still exceeds this
    limit in vectors or queries is split across tasks.
    """

    trees: int = 8
    leaf_size: int = 128
    sample_size: int = 32_768
    least_sample_per_leaf: int = 16
    trial_queries: int = 256
    recall: float = 0.97
    vectors_per_task: int = 20_000
    seed: int = 0


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and a finite, non-zero embedding."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = vectors_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.selectExpr("bigint(vec_id) AS vec_id", "embedding")


def _to_embedding_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.asarray(pc.list_flatten(batch["embedding"]), np.float64).reshape(
        len(batch), -1
    )


def _find_nearest(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``k`` nearest candidates for each query, including ties.

    A matrix product shortlists the candidates, with a tolerance for its floating-point error.
    """
    vectors = _to_embedding_matrix(candidates)
    ids = np.asarray(candidates["vec_id"])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    block_size = MAX_DISTANCES_PER_BLOCK // len(ids) + 1
    for start in range(0, len(queries), block_size):
        block = queries.slice(start, block_size)
        query_vectors = _to_embedding_matrix(block)
        query_ids = np.asarray(block["vec_id"])
        approx_scores = np.where(
            query_ids[:, None] == ids,
            np.inf,
            squared_norms - 2 * query_vectors @ vectors.T,
        )
        tolerance = 1e-12 * (
            squared_norms + np.einsum("ij,ij->i", query_vectors, query_vectors)[:, None]
        )
        kth_score = np.partition(approx_scores + tolerance, min(k, len(ids)) - 1)[
            :, [min(k, len(ids)) - 1]
        ]
        shortlist = np.array(
            np.nonzero(
                (approx_scores - tolerance <= kth_score) & (approx_scores < np.inf)
            )
        )
        for rows, columns in np.array_split(
            shortlist,
            shortlist.size * vectors.shape[1] // MAX_DISTANCES_PER_BLOCK + 1,
            1,
        ):
            scores = np.sqrt(
                np.square(query_vectors[rows] - vectors[columns]).sum(axis=1)
            )
            yield pa.record_batch(
                {"query_id": query_ids[rows], "vec_id": ids[columns], "score": scores}
            )


def _best(pair_batches: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    pairs = pa.concat_batches(pair_batches).sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    pairs = pairs.take(
        ragged.find_run_offsets(
            pairs["query_id"].to_numpy(), pairs["vec_id"].to_numpy()
        )[:-1]
    )
    offsets = ragged.find_run_offsets(pairs["query_id"].to_numpy())
    return pairs.take(
        ragged.expand_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
    )


def _prune_to_top_k(
    pair_batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Prune a task's pairs to the top ``k`` per query, one buffer at a time to bound memory use."""
    buffer, buffered_rows = [], 0
    for pairs in pair_batches:
        buffer.append(pairs)
        buffered_rows += len(pairs)
        if buffered_rows > MAX_DISTANCES_PER_BLOCK:
            yield _best(buffer, k)
            buffer, buffered_rows = [], 0
    if buffer:
        yield _best(buffer, k)


def _rank_neighbours(pairs_df: DataFrame, k: int) -> DataFrame:
    top_k_df = top_per_group(
        pairs_df.repartition("query_id").distinct(),
        ["query_id"],
        ["score", "vec_id"],
        k,
    )
    return top_k_df.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def find_exact_neighbours(
    vectors_df: DataFrame, queries: pa.Table, k: int = 10
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours by brute force, for measuring recall.

    Compares a bounded set of queries with every vector, block by block. Expects the output of ``filter_valid_vectors``.
    """
    prepare_session(vectors_df.sparkSession)

    def scan_partition(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _prune_to_top_k(
            (pairs for block in blocks for pairs in _find_nearest(queries, block, k)), k
        )

    return _rank_neighbours(vectors_df.mapInArrow(scan_partition, PAIR_SCHEMA), k)


def _sample(df: DataFrame, size: int, seed: int) -> pa.Table:
    """Sample at most ``size`` rows by hashing their ids, so the result does not depend on partitioning."""
    hashed_df = df.selectExpr(
        "*", f"pmod(xxhash64(vec_id, {seed:d}), {max(df.count(), 1)}L) AS draw"
    )
    return (
        hashed_df.filter(f"draw < {size:d}")
        .orderBy("draw", "vec_id")
        .limit(size)
        .drop("draw")
        .toArrow()
    )


def _find_fallback_leaves(forest: Forest, sample: np.ndarray, k: int) -> np.ndarray:
    """Return, for each cell of the first tree, leaves that together hold more than ``k`` vectors.

    Lower levels can produce empty leaves, so queries also visit these fallbacks to guarantee enough candidates.
    Without lower levels every leaf is large enough, and no fallbacks are returned.
    """
    count = min(k + 1, len(sample)) if forest.lower_levels else 0
    leaves = np.sort(forest.leaves_of(sample)[:, 0])
    cell_starts = np.searchsorted(
        leaves >> forest.lower_levels, np.arange(forest.cells_per_tree)
    )
    return leaves[
        np.minimum(cell_starts, len(leaves) - count)[:, None] + np.arange(count)
    ]


def _fit_forest(
    index_df: DataFrame, k: int, settings: SearchSettings
) -> tuple[Forest, np.ndarray]:
    """Fit a forest on a sample of the index and return it with its fallback leaves."""
    sample = np.unique(
        _to_embedding_matrix(_sample(index_df, settings.sample_size, settings.seed)),
        axis=0,
    )
    num_vectors = index_df.count()
    # With 2 * k sampled vectors per cell, any single cell provides enough candidates.
    num_cells = min(
        num_vectors // settings.leaf_size,
        len(sample) // max(settings.least_sample_per_leaf, 2 * k + 2),
    )
    depth = max(num_cells.bit_length() - 1, 0)
    lower_levels = (
        min(
            ((num_vectors >> depth) // settings.vectors_per_task).bit_length(),
            sample.shape[1],
        )
        if depth
        else 0
    )
    forest = Forest.fit(
        sample, settings.trees if depth else 1, depth, settings.seed, lower_levels
    )
    return forest, _find_fallback_leaves(forest, sample, k)


def estimate_visits_for_recall(
    forest: Forest, queries: np.ndarray, neighbours: list[np.ndarray], recall: float
) -> int:
    """Estimate the number of leaf visits per query needed to reach ``recall``.

    Advances all searches one leaf at a time until that fraction of the true ``neighbours``, given as vectors, is found.
    """
    searches = [
        (forest.search(query), forest.leaves_of(vectors))
        for query, vectors in zip(queries, neighbours)
    ]
    total, num_visits = sum(map(len, neighbours)), 0
    while total - sum(len(missing) for _, missing in searches) < ceil(recall * total):
        searches = [
            (leaves, missing[(missing != next(leaves)).all(axis=1)])
            for leaves, missing in searches
            if len(missing)
        ]
        num_visits += 1
    return max(num_visits, len(forest.offsets))


def _tune_leaf_visits(
    forest: Forest, index_df: DataFrame, trial_queries: pa.Table, k: int, recall: float
) -> int:
    """Return the minimum number of leaf visits at which the trial queries reach ``recall`` on the full index."""
    ground_truth_df = find_exact_neighbours(index_df, trial_queries, k).select(
        "query_id", "vec_id"
    )
    neighbours = index_df.join(ground_truth_df.hint("broadcast"), "vec_id").toArrow()
    if not len(neighbours):
        return 1
    vectors = _to_embedding_matrix(neighbours)
    query_ids = np.asarray(neighbours["query_id"])
    neighbours_by_query = [
        vectors[query_ids == query_id]
        for query_id in trial_queries["vec_id"].to_pylist()
    ]
    return estimate_visits_for_recall(
        forest, _to_embedding_matrix(trial_queries), neighbours_by_query, recall
    )


def _with_leaves(
    df: DataFrame, broadcast_model: Broadcast, num_visits: int | None = None
) -> DataFrame:
    """Add a ``leaves`` column: the leaves containing each vector or, if ``num_visits`` is set, the leaves to search."""
    block_size = MAX_DISTANCES_PER_BLOCK // (num_visits or 1) + 1

    def find_leaves(vectors: np.ndarray) -> np.ndarray:
        forest, fallback_leaves = broadcast_model.value
        assigned_leaves = forest.leaves_of(vectors)
        if num_visits is None:
            return assigned_leaves
        visited_leaves = np.array(
            [
                np.fromiter(forest.search(vector), np.int64, num_visits)
                for vector in vectors
            ]
        )
        return np.hstack(
            [
                visited_leaves,
                fallback_leaves[assigned_leaves[:, 0] >> forest.lower_levels],
            ]
        )

    def append_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(start, block_size)
            for batch in batches
            for start in range(0, len(batch), block_size)
        ):
            leaves = find_leaves(_to_embedding_matrix(block))
            offsets = leaves.shape[1] * np.arange(len(leaves) + 1)
            yield block.append_column(
                "leaves", ragged.to_lists(leaves.ravel(), offsets)
            )

    schema = StructType([*df.schema, StructField("leaves", ArrayType(LongType()))])
    return df.mapInArrow(append_leaves, schema).withColumn(
        "is_query", lit(bool(num_visits))
    )


def _split_skewed_leaves(routed_df: DataFrame, rows_per_task: int) -> DataFrame:
    """Salt skewed leaves by splitting each into a grid of parts.

    Each vector is replicated across one grid row and each query across one grid column, so every pair shares a part.
    """
    exploded_df = routed_df.selectExpr(
        "explode(array_distinct(leaves)) AS leaf", "is_query", "vec_id", "embedding"
    )
    axis_predicates = {"height": "NOT is_query", "width": "is_query"}
    grids_df = aggregate(
        exploded_df,
        ["leaf"],
        *(
            f"ceil(count_if({predicate}) / {rows_per_task:d}) AS {axis}"
            for axis, predicate in axis_predicates.items()
        ),
    )
    parts_expr = """IF(
        is_query,
        transform(sequence(0, height - 1), row -> row * width + pmod(hash(vec_id), width)),
        transform(sequence(0, width - 1), column -> pmod(hash(vec_id), height) * width + column)
    )"""
    joined_df = lookup_join(
        exploded_df,
        checkpoint_to_storage(grids_df.filter("height * width > 0")),
        ["leaf"],
        "inner",
        ["vec_id"],
    )
    return joined_df.selectExpr(*exploded_df.columns, f"explode({parts_expr}) AS part")


def _rerank(k: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rerank the candidates in each leaf part by exact distance.

    Input must be sorted by ``leaf``, ``part`` and ``is_query``: a part's vectors are buffered first, and its queries
    are then streamed against them.
    """

    def iter_runs() -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
        for batch in batches:
            leaf, part, is_query = (
                batch[name].to_numpy(False) for name in ("leaf", "part", "is_query")
            )
            for start, end in pairwise(
                ragged.find_run_offsets(leaf, part, is_query).tolist()
            ):
                yield (leaf[start], part[start]), is_query[start], batch[start:end]

    def iter_scored_pairs() -> Iterator[pa.RecordBatch]:
        for _, part_runs in groupby(iter_runs(), lambda run: run[0]):
            candidates = []
            for _, is_query, rows in part_runs:
                if not is_query:
                    candidates.append(rows)
                elif candidates:
                    yield from _find_nearest(rows, pa.concat_batches(candidates), k)

    return _prune_to_top_k(iter_scored_pairs(), k)


def _deduplicate_vectors(vectors_df: DataFrame, dimensions: int) -> DataFrame:
    return aggregate(
        vectors_df.filter(f"size(embedding) = {dimensions:d}"),
        ["vec_id"],
        "min(embedding) AS embedding",
    )


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Only rows that pass
    ``filter_valid_vectors`` and have the most common embedding dimension are used. Rows that share an id are
    deduplicated, keeping the smallest embedding.

    A query never matches its own id, and ties are broken by the smaller id. Among identical vectors, only the
    ``k`` + 1 smallest ids can therefore be returned, so only those are indexed.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the distance as ``score``. The result is empty if there
    are no vectors or no queries.
    """
    spark = vectors_df.sparkSession
    prepare_session(spark)
    dimension_counts_df = aggregate(
        filter_valid_vectors(vectors_df),
        ["size(embedding) AS dimensions"],
        "count(*) AS n",
    )
    dimensions = dimension_counts_df.selectExpr(
        "coalesce(max(struct(n, dimensions)).dimensions, 0)"
    ).first()[0]
    queries_df = checkpoint_to_storage(
        _deduplicate_vectors(filter_valid_vectors(queries_df), dimensions)
    )
    if queries_df.isEmpty():
        return _rank_neighbours(spark.createDataFrame([], PAIR_SCHEMA), k)
    deduplicated_df = top_per_group(
        _deduplicate_vectors(filter_valid_vectors(vectors_df), dimensions),
        ["embedding"],
        ["vec_id"],
        k + 1,
    )
    index_df = checkpoint_to_storage(deduplicated_df.drop("rank_no"))

    forest, fallback_leaves = _fit_forest(index_df, k, settings)
    trial_queries = _sample(queries_df, settings.trial_queries, settings.seed + 1)
    num_visits = _tune_leaf_visits(forest, index_df, trial_queries, k, settings.recall)
    # Safe to broadcast: both store only a few values per cell, and the sample size bounds the number of cells.
    broadcast_model = spark.sparkContext.broadcast((forest, fallback_leaves))
    routed_df = checkpoint_to_storage(
        _with_leaves(index_df, broadcast_model).union(
            _with_leaves(queries_df, broadcast_model, num_visits)
        )
    )
    partitioned_df = _split_skewed_leaves(
        routed_df, settings.vectors_per_task
    ).repartition("leaf", "part")
    return _rank_neighbours(
        partitioned_df.sortWithinPartitions("leaf", "part", "is_query").mapInArrow(
            partial(_rerank, k), PAIR_SCHEMA
        ),
        k,
    )
