"""Connected components by iterative graph contraction.

In each pass, every task finds the components of its local edges, and each node is assigned the
lowest-ranked candidate leader across tasks. Edge endpoints are then replaced by their leaders and
self-loops are dropped. Leaders are ranked by a reseeded hash in each pass, which removes a constant
fraction of the nodes even on a long chain (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). The edges of a high-degree node stay distributed across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillwright.scaling.lookup import lookup_join
from tillwright.session import register_pickle_by_value
from tillwright.storage.scratch import materialize

register_pickle_by_value(__name__)


def connected_components(
    edges_df: DataFrame, edges_per_chunk: int = 500_000
) -> DataFrame:
    """Given edges ``(a, b)``, return one row per ``node`` with the ``leader`` of its component.

    Nodes with only self-loops are excluded. A task holds about ``edges_per_chunk`` edges in memory
    at a time.
    """
    remaining_df = _distinct_edges(edges_df)
    levels = []
    while not remaining_df.isEmpty():
        leaders_df = materialize(
            _select_leaders(remaining_df, len(levels), edges_per_chunk), "leaders"
        )
        levels.append(leaders_df)
        contracted_df = remaining_df
        for endpoint in ("a", "b"):
            contracted_df = _map_to_leaders(
                contracted_df, endpoint, leaders_df, keyed_like=remaining_df
            )
        remaining_df = _distinct_edges(contracted_df)

    if not levels:
        return remaining_df.toDF("node", "leader")
    # Resolve the levels in reverse order to join the smallest tables first.
    components_df = levels.pop()
    while levels:
        components_df = materialize(
            _map_to_leaders(levels.pop(), "leader", components_df), "components"
        )
    return components_df


def find_min_connected_nodes(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node id in each node's component. Runs within a task on zero-based ids."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_df = edges_df.where(col("a") != col("b"))
    canonical_df = non_loop_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_df.distinct(), "edges")


def _map_to_leaders(
    df: DataFrame,
    node_col: str,
    leaders_df: DataFrame,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined_df = lookup_join(
        df, leaders_df.toDF(node_col, "_leader"), [node_col], keyed_like=keyed_like
    )
    return joined_df.withColumn(node_col, coalesce("_leader", node_col)).select(
        *df.columns
    )


def _select_leaders(edges_df: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    def hash_node(node_col: str):
        return xxhash64(lit(seed), node_col)

    def find_candidate_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, edges_per_chunk):
            yield from _find_local_leaders(chunk).to_batches(max_chunksize=10_000)

    node_type = edges_df.schema["a"].dataType.simpleString()
    ranked_df = edges_df.withColumns(
        {"a_rank": hash_node("a"), "b_rank": hash_node("b")}
    )
    candidates_df = ranked_df.mapInArrow(
        find_candidate_leaders, f"node {node_type}, leader {node_type}"
    )
    best_leader = min_by("leader", struct(hash_node("leader"), "leader"))
    return candidates_df.groupBy("node").agg(best_leader.alias("leader"))


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            row_count += buffer[-1].num_rows
            if row_count >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_leaders(edges: pa.Table) -> pa.Table:
    """Map each node in ``edges`` to the lowest-ranked node in its local component."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
    encoded = endpoints.dictionary_encode()
    codes = encoded.indices.to_numpy()
    ranks = np.empty(len(encoded.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    root = find_min_connected_nodes(
        len(ranks), *np.split(np.argsort(rank_order)[codes], 2)
    )
    nodes = encoded.dictionary.take(rank_order)
    return pa.table({"node": nodes, "leader": nodes.take(root)})
