"""A Jaccard similarity self-join over word shingles, using MinHash LSH banding.

1. Collapse documents with the same shingle set into one *node*, so duplicates add no further cost.
2. Shuffle nodes by band hash. Near-duplicates collide in many bands, so buckets with identical
   members are deduplicated, keeping the first.
3. Split each bucket into *blocks* of bounded size; each pair of blocks is a *tile*. A task verifies
   a tile on the full shingle sets with a matrix product. Pairs count only in their first shared band.
4. Emit one row per node from each tile, rather than one per pair, with its link count and a
   connected node. The connected components of these edges are the duplicate clusters (*classes*).

Bucket sizes are not capped. n distinct near-duplicates have O(n²) links, so counting them takes
quadratic work, but it is spread evenly across tiles and no task holds more than two blocks.
Dropping near-duplicates only requires the clusters, which takes O(n) work for such a group: see
:meth:`JaccardJoin.drop_near_copies`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwright.llm.batches import per_document_udf, values
from tillwright.llm.minhash import Banding, MinHashSketcher, shingle_set
from tillwright.llm.rows import (
    fetch_documents,
    with_row_ids,
    row_sort_key,
    to_utf8,
    workspace,
)
from tillwright.scaling.components import connected_components, find_min_connected_nodes
from tillwright.scaling.lookup import lookup_join
from tillwright.session import task_count
from tillwright.storage.scratch import materialize

# Minimum node weight in shingles, which also bounds the number of nodes per block.
_MIN_WEIGHT = 1_000
_COLUMNS_PER_BATCH = 2_048
# Up to this many blocks, verifying all of a bucket's tiles is cheaper than a partial second pass.
_MAX_BLOCKS_IN_ONE_PASS = 4
_BUCKET_KEYS = ["bucket", "band"]


class _TileMember(NamedTuple):
    tile: bytes
    is_left: bool
    is_right: bool
    node: int
    copies: int
    earlier_bands: np.ndarray
    text: bytes


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability
    ``recall``, which rises with similarity. Each block holds about ``block_shingles`` shingles.

    A text shorter than one shingle only matches texts with the same words; null and empty texts
    match each other. Repeated rows are treated as ordinary duplicates, and a null ``doc_id`` sorts
    last. Only ``doc_id`` and ``text`` are read. Empty input produces an empty result.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    recall: float = 0.9999
    max_hashes: int = 256
    block_shingles: int = 1_000_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``kept`` per document.

        A class is a cluster (connected component) of linked rows, identified by its smallest
        ``doc_id``. Exactly one row per cluster is kept. ``n_links`` counts the other rows similar
        to this one, including exact duplicates.
        """
        clustered = self._classify(docs, count_links=True)
        return clustered.select(
            "key.doc_id", "class_id", "class_size", "n_links", "kept"
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, returning the kept row of each cluster unchanged.

        In an oversized bucket, the first pass compares every block against a single block. Pairs
        within the largest resulting cluster cannot affect the result, so the second pass skips them.
        """
        kept_keys = self._classify(docs, count_links=False).where("kept").select("key")
        return fetch_documents(docs, kept_keys).select("document.*")

    def _classify(self, docs: DataFrame, count_links: bool) -> DataFrame:
        banding = Banding.for_recall(self.threshold, self.recall, self.max_hashes)
        sketch_udf = per_document_udf(
            MinHashSketcher(banding, self.words_per_shingle),
            MinHashSketcher.RETURN_TYPE,
        )
        with workspace(docs.sparkSession, "near-copies") as persist_result:
            sketches = with_row_ids(docs, sketch_udf(to_utf8("text")).alias("sketch"))
            rows = materialize(sketches.select("key", "row", "sketch.*"), "sketches")
            nodes = materialize(_collapse_duplicates(rows), "nodes")
            members = materialize(self._bucket_members(nodes, count_links), "members")
            links = materialize(
                self._verify(_assign_tiles(docs, nodes, members)), "links"
            )
            oversized = members.where("leading_blocks < blocks")
            if not oversized.isEmpty():
                extra_links = self._verify(
                    _assign_tiles(docs, nodes, self._strays_first(oversized, links))
                )
                links = links.union(materialize(extra_links, "links"))
            clustered = lookup_join(
                rows, _summarize_nodes(nodes, links), ["digest"], "inner"
            )
            return persist_result(
                clustered.select(
                    "key",
                    col("class_first.key.doc_id").alias("class_id"),
                    "class_size",
                    "n_links",
                    (col("row") == col("class_first.row")).alias("kept"),
                )
            )

    def _bucket_members(self, nodes: DataFrame, count_links: bool) -> DataFrame:
        """Return one row per node and candidate bucket, with the node's ``block`` in that bucket.

        A bucket's ``leading_blocks`` are compared with all its ``blocks``; the remaining blocks are
        not compared with each other.
        """
        weight = greatest("size", lit(_MIN_WEIGHT)).alias("weight")
        node_bands = nodes.select(
            "node", weight, posexplode("bands").alias("band", "bucket")
        )
        buckets = node_bands.groupBy(_BUCKET_KEYS).agg(
            count("*").alias("nodes"),
            struct(F.min("node"), bit_xor(xxhash64("node"))).alias("fingerprint"),
            ceil(F.sum("weight") / self.block_shingles).alias("blocks"),
        )
        unique_buckets = (
            buckets.where(col("nodes") > 1)
            .groupBy("fingerprint")
            .agg(F.min(struct("band", "bucket", "blocks")).alias("first"))
            .select("first.*")
        )
        members = lookup_join(
            node_bands, materialize(unique_buckets, "buckets"), _BUCKET_KEYS, "inner"
        )
        n_blocks = col("blocks")
        is_single_pass = lit(count_links) | (n_blocks <= _MAX_BLOCKS_IN_ONE_PASS)
        n_leading = when(is_single_pass, n_blocks).otherwise(1)
        return members.withColumns(
            {"block": _node_block_id(n_blocks), "leading_blocks": n_leading}
        )

    def _strays_first(self, oversized: DataFrame, links: DataFrame) -> DataFrame:
        """Reassign members outside their bucket's largest cluster to the leading blocks."""
        clustered = materialize(
            _with_component_leaders(oversized.drop("leading_blocks"), links), "members"
        )
        clusters = clustered.groupBy(*_BUCKET_KEYS, "leader").agg(
            F.sum("weight").alias("weight")
        )
        residual_weight = F.sum("weight") - F.max("weight")
        buckets = clusters.groupBy(_BUCKET_KEYS).agg(
            max_by("leader", "weight").alias("largest"),
            ceil(residual_weight / self.block_shingles).alias("leading_blocks"),
        )
        unresolved_buckets = materialize(buckets.where("leading_blocks > 0"), "buckets")
        n_leading = col("leading_blocks")
        is_residual = col("leader") != col("largest")
        block_id = when(is_residual, _node_block_id(n_leading)).otherwise(
            n_leading + col("block")
        )
        members = lookup_join(clustered, unresolved_buckets, _BUCKET_KEYS, "inner")
        return members.withColumns(
            {"block": block_id, "blocks": n_leading + col("blocks")}
        )

    def _verify(self, tiles: DataFrame) -> DataFrame:
        compute_links = partial(
            _compute_tile_links,
            threshold=self.threshold,
            words_per_shingle=self.words_per_shingle,
        )

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            members = chain.from_iterable(
                map(_TileMember, *map(values, batch.columns)) for batch in batches
            )
            by_tile = groupby(members, lambda member: member.tile)
            links = chain.from_iterable(
                compute_links(list(tile)) for _, tile in by_tile
            )
            for rows in batched(links, 10_000):
                yield pa.record_batch(
                    list(np.array(rows, np.int64).T), ["node", "links", "peer"]
                )

        partitioned = tiles.repartition(task_count(tiles.sparkSession), "tile")
        sorted_tiles = partitioned.sortWithinPartitions("tile", "node").select(
            *_TileMember._fields
        )
        return sorted_tiles.mapInArrow(
            verify_partition, "node bigint, links bigint, peer bigint"
        )


def _collapse_duplicates(rows: DataFrame) -> DataFrame:
    nodes = rows.groupBy("digest", "size").agg(
        F.min(row_sort_key()).alias("first"),
        count("*").alias("copies"),
        any_value("bands").alias("bands"),
    )
    return nodes.withColumn("node", col("first.row"))


def _node_block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _assign_tiles(docs: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row for each tile that a node belongs to, including the node's text."""
    block_id = col("block")
    other_id = col("other")
    n_leading = col("leading_blocks")
    n_tiles = (
        when(block_id < n_leading, col("blocks")).otherwise(n_leading).alias("meets")
    )
    memberships = members.groupBy("node").agg(
        collect_list(struct(*_BUCKET_KEYS, block_id, n_tiles)).alias("in")
    )
    candidates = memberships.join(
        nodes.select("node", "first.key", "copies", "bands"), "node"
    )
    bucket_rows = fetch_documents(docs, candidates).select(
        "node", "copies", "bands", to_utf8("document.text").alias("text"), inline("in")
    )
    block_pairs = bucket_rows.withColumn(
        "other", explode(sequence(lit(0), col("meets") - 1))
    )
    return block_pairs.select(
        to_utf8(
            concat_ws(
                " ",
                "bucket",
                "band",
                least(block_id, other_id),
                greatest(block_id, other_id),
            )
        ),
        block_id <= other_id,
        block_id >= other_id,
        "node",
        "copies",
        F.slice("bands", 1, col("band")),
        "text",
    ).toDF(*_TileMember._fields)


def _compute_tile_links(
    members: Sequence[_TileMember], threshold: float, words_per_shingle: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (node, linked row count, smallest connected node) for each linked node in a tile."""
    left = np.flatnonzero([member.is_left for member in members])
    right = np.flatnonzero([member.is_right for member in members])
    is_diagonal_tile = members[0].is_left and members[0].is_right
    is_candidate = left[:, None] < right if is_diagonal_tile else left[:, None] != right
    for band in np.array([member.earlier_bands for member in members]).T:
        is_candidate &= band[left, None] != band[right]
    if not is_candidate.any():
        return

    shingle_sets = [shingle_set(member.text, words_per_shingle) for member in members]
    sizes = np.array(list(map(len, shingle_sets)))
    intersections = _intersection_sizes(shingle_sets)[np.ix_(left, right)]
    similarity = intersections / (sizes[left, None] + sizes[right] - intersections)
    left_idx, right_idx = np.nonzero(is_candidate & (similarity >= threshold))
    src, dst = left[left_idx], right[right_idx]

    row_counts = np.array([member.copies for member in members])
    link_counts = np.bincount(
        np.append(src, dst), row_counts[np.append(dst, src)], len(members)
    )
    peers = find_min_connected_nodes(len(members), src, dst)
    for idx in np.flatnonzero(link_counts):
        yield members[idx].node, int(link_counts[idx]), members[peers[idx]].node


def _intersection_sizes(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the number of shared shingles for each pair of different sets.

    Multiplies the incidence matrix by its transpose in column batches. Shingles are numbered in
    order of first occurrence, so each batch tends to involve only a few sets.
    """
    set_ids = np.arange(len(shingle_sets), dtype=np.int32).repeat(
        list(map(len, shingle_sets))
    )
    shingle_ids = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    is_shared = np.bincount(shingle_ids) > 1
    entries = np.flatnonzero(is_shared[shingle_ids])
    entries = entries[np.argsort(shingle_ids[entries], kind="stable")]
    set_ids = set_ids[entries]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[entries]]

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int32)
    for batch_start in range(0, is_shared.sum(), _COLUMNS_PER_BATCH):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMNS_PER_BATCH])
        )
        in_batch = np.bincount(set_ids[batch], minlength=len(shingle_sets)) > 0
        incidence = np.zeros(
            (in_batch.sum(), columns[batch][-1] - batch_start + 1), np.float32
        )
        incidence[
            (np.cumsum(in_batch) - 1)[set_ids[batch]], columns[batch] - batch_start
        ] = 1
        intersections[np.ix_(in_batch, in_batch)] += (incidence @ incidence.T).astype(
            np.int32
        )
    return intersections


def _with_component_leaders(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``leader`` column with the representative of each node's connected component."""
    leaders = connected_components(
        links.select(col("node").alias("a"), col("peer").alias("b"))
    )
    return df.join(leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "node")
    )


def _summarize_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links``, the cluster size and the cluster's first row for each ``digest``."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = _with_component_leaders(
        nodes.join(link_counts, "node", "left"), links
    ).select(
        "digest",
        "first",
        "copies",
        "leader",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )
    clustered = materialize(clustered, "nodes")
    clusters = clustered.groupBy("leader").agg(
        F.min("first").alias("class_first"), F.sum("copies").alias("class_size")
    )
    return lookup_join(clustered, materialize(clusters, "classes"), ["leader"], "inner")
