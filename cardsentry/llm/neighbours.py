"""Approximate nearest neighbour search by inner product, using robust-pruned graphs.

Rows are hash-partitioned into shards of bounded size, with one graph per shard. Queries are sent to
every shard in blocks, where beam search finds candidates that are then scored exactly. The top
results of all shards are merged. Duplicate vectors are spread across shards and share one node
within each shard.

Vector tables have an integer ``vec_id`` and an ``embedding``. Rows are ignored if the id is null or
the vector is null, zero, or has a null or non-finite component. Identical rows are deduplicated.
Only vectors of the same dimension are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from cardsentry.llm.batches import to_list_array, to_matrix
from cardsentry.llm.proximity_graph import (
    POINTS_PER_STEP,
    GraphConfig,
    beam_search,
    build_graph,
)
from cardsentry.session import task_count
from cardsentry.storage.scratch import materialize, materialize_with_metric

NODE_SCHEMA = "shard long, dims int, node long, vec_ids array<long>, vector {vector}, edges array<int>"
MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Shards and blocks are not split below this size just to increase parallelism.
MIN_GROUP_ROWS = 16_384
# Maximum vector components per shard or block, and the minimum counted per row to cover edges and ids.
MAX_GROUP_VALUES, LEAST_ROW_VALUES = 1 << 23, 64

# A graph's first nodes are the search entry points: this many largest-norm vectors, then random ones.
LARGEST_NORM_FIRST = 16

# Sufficient for 0.97 recall even on unstructured random 64-dimensional vectors.
LEAST_BEAM, BEAM_PER_ROOT_OF_NODES = 192, 1.5

CandidateGenerator = Callable[
    [np.ndarray, np.ndarray], Callable[[np.ndarray], np.ndarray]
]


@dataclass(frozen=True)
class VectorIndex:
    """A sharded graph index. ``nodes`` holds all graphs in a table that can be saved and reloaded.

    Vectors keep their input data type and are upcast only for scoring.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int | None = None,
        config: GraphConfig = GraphConfig(),
    ) -> VectorIndex:
        """Index every valid row without sampling. A task holds about ``shard_rows`` rows at a time.

        Each query searches every shard, so the default is the fewest shards ``group_count`` allows.
        """
        sharded_df, _ = _hash_into_groups(
            vectors, "shard", shard_rows, task_count(vectors.sparkSession)
        )
        schema = NODE_SCHEMA.format_map(dict(sharded_df.dtypes))
        graphs = _group_round_robin(sharded_df, col("shard")).applyInArrow(
            lambda rows: _build_shard_graph(rows, config), schema
        )
        return cls(materialize(graphs))

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int | None = None,
        block_rows: int | None = None,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Ranks start at 1. The score is the double-precision inner product; ties go to the smaller id.
        A query never matches its own id, and queries with the same id share one result list. If
        there are at most ``k`` candidates, all are returned. The default beam width grows with the
        shard size.
        """

        def make_beam_searcher(vectors: np.ndarray, graph: np.ndarray):
            default_width = max(
                LEAST_BEAM, round(BEAM_PER_ROOT_OF_NODES * math.sqrt(len(vectors)))
            )
            points = _scale_by_median_norm(vectors)
            width = max(beam_width or default_width, 2 * k)
            return lambda query_batch: beam_search(
                points, graph, _unit_vectors(query_batch), width
            )

        return self._best(queries, k, block_rows, make_beam_searcher)

    def recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        k: int,
        block_rows: int | None = None,
    ) -> float:
        """Compute recall@k of ``results`` against an exact brute-force search."""

        def make_exact_searcher(vectors: np.ndarray, _: np.ndarray):
            return lambda query_batch: np.argsort(-query_batch @ vectors.T, axis=1)[
                :, : 4 * k
            ]

        hits = results.select("query_id", "vec_id", lit(1).alias("hit"))
        exact = self._best(queries, k, block_rows, make_exact_searcher)
        joined = exact.join(hits, ["query_id", "vec_id"], "left")
        return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]

    def _best(
        self,
        queries: DataFrame,
        k: int,
        block_rows: int | None,
        make_searcher: CandidateGenerator,
    ) -> DataFrame:
        num_shards = self.nodes.agg(zeroifnull(F.max("shard"))).first()[0] + 1
        tasks_per_shard = math.ceil(task_count(queries.sparkSession) / num_shards)
        queries, num_blocks = _hash_into_groups(
            queries, "block", block_rows, tasks_per_shard
        )
        group_id = col("shard") * num_blocks + col("block")
        nodes = _group_round_robin(
            self.nodes.withColumn("block", _explode_range(num_blocks)), group_id
        )
        queries = _group_round_robin(
            queries.withColumn("shard", _explode_range(num_shards)), group_id
        )
        matches = nodes.cogroup(queries).applyInArrow(
            lambda nodes, queries: _search_shard(nodes, queries, k, make_searcher),
            "query_id long, vec_id long, score double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)


def group_count(num_rows: int, dims: int, num_tasks: int) -> int:
    """Return the number of shards or blocks: up to one per task, or more if memory requires it."""
    parallelism = min(num_tasks, math.ceil(num_rows / MIN_GROUP_ROWS))
    return max(
        1,
        parallelism,
        math.ceil(num_rows * max(dims, LEAST_ROW_VALUES) / MAX_GROUP_VALUES),
    )


def _hash_into_groups(
    vectors: DataFrame, group_col: str, group_rows: int | None, num_tasks: int
) -> tuple[DataFrame, int]:
    """Hash valid rows into groups of about ``group_rows``, returning the rows and the group count."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    valid_df = vectors.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )
    metrics = struct(F.count("*"), zeroifnull(ceil(avg(size("vector")))))
    distinct_df, (count, dims) = materialize_with_metric(valid_df.distinct(), metrics)
    num_groups = (
        max(1, math.ceil(count / group_rows))
        if group_rows
        else group_count(count, dims, num_tasks)
    )
    group_id = pmod(xxhash64("vec_id", "vector"), lit(num_groups))
    return (
        distinct_df.withColumns({group_col: group_id, "dims": size("vector")}),
        num_groups,
    )


def _group_round_robin(df: DataFrame, group_id: Column) -> GroupedData:
    """Group rows by ``group_id`` and vector dimension.

    Groups are assigned to partitions round-robin, because hashing so few keys would cause skew.
    """
    num_tasks = task_count(df.sparkSession)
    assigned_df = df.withColumns(
        {"cell": group_id, "task": (group_id % num_tasks).cast("int")}
    )
    return assigned_df.repartitionById(num_tasks, "task").groupBy(
        "task", "cell", "dims"
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))


def _to_vector_matrix(rows: pa.Table) -> np.ndarray:
    return to_matrix(rows["vector"], rows["dims"][0].as_py()).astype(np.float64)


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _relative_norms(vectors: np.ndarray) -> np.ndarray:
    """Return a column of norms divided by their median, clipped so their squares fit in float32."""
    norms = (vectors * _unit_vectors(vectors)).sum(axis=1, keepdims=True)
    return (norms / np.median(norms)).clip(1e-12, 1e12).astype(np.float32)


def _scale_by_median_norm(vectors: np.ndarray) -> np.ndarray:
    return _unit_vectors(vectors) * _relative_norms(vectors)


def _build_shard_graph(rows: pa.Table, config: GraphConfig) -> pa.Table:
    """Build the graph for one shard and return its nodes.

    Vectors are inverted in the unit sphere, so that their Euclidean neighbours are the ones needed
    for inner product search (Zhou et al., 2019). Unit vectors are unchanged by the inversion.
    """
    rows = rows.sort_by("vec_id")
    vectors, first_rows, row_to_node, counts = np.unique(
        _to_vector_matrix(rows),
        axis=0,
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    ids = np.split(
        rows["vec_id"].to_numpy()[row_to_node.argsort(kind="stable")],
        counts.cumsum()[:-1],
    )
    norms = _relative_norms(vectors)
    order = np.argsort(-norms[:, 0], kind="stable")
    np.random.default_rng(0).shuffle(order[LARGEST_NORM_FIRST:])
    graph = build_graph((_unit_vectors(vectors) / norms)[order], config)
    return pa.table(
        {
            "shard": rows["shard"][: len(order)],
            "dims": rows["dims"][: len(order)],
            "node": np.arange(len(order)),
            "vec_ids": to_list_array([ids[node] for node in order], np.int64),
            "vector": rows["vector"].take(first_rows[order]),
            "edges": to_list_array(graph, np.int32),
        }
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, make_searcher: CandidateGenerator
) -> pa.Table:
    """Score candidates from one shard and return the top ``k`` matches for each query in a block."""
    if not len(nodes) or not len(queries):
        return MATCH_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_vector_matrix(nodes)
    query_vectors = _to_vector_matrix(queries)
    find_candidates = make_searcher(
        vectors, to_matrix(nodes["edges"], len(nodes["edges"][0]))
    )
    # Duplicates tie, so only a node's k smallest ids matter, plus one in case the query's is among them.
    smallest_ids = pc.list_slice(nodes["vec_ids"], 0, k + 1).combine_chunks()
    query_ids = queries["vec_id"].to_numpy()
    matches = []
    for start in range(0, len(query_vectors), POINTS_PER_STEP):
        for row, candidates in enumerate(
            find_candidates(query_vectors[start : start + POINTS_PER_STEP]), start
        ):
            id_lists = smallest_ids.take(candidates)
            ids = id_lists.flatten().to_numpy()
            scores = np.repeat(
                (vectors[candidates] * query_vectors[row]).sum(axis=1),
                id_lists.value_lengths(),
            )
            order = np.lexsort((ids, -scores))
            top_k = order[ids[order] != query_ids[row]][:k]
            matches.append(
                (np.full(len(top_k), query_ids[row]), ids[top_k], scores[top_k])
            )
    return pa.table([np.concatenate(column) for column in zip(*matches)], MATCH_SCHEMA)
