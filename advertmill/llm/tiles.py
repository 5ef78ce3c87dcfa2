"""Pairwise set comparison within buckets, using bounded-size tiles and comparing each pair once.

Each bucket is hash-partitioned into blocks, and a tile is a pair of blocks; most buckets fit in one
tile. Two sets usually share many buckets, so each set carries its `earlier` buckets and a tile skips
pairs that share one of them. Pairs are never shuffled: a tile emits at most one row per set.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmill.llm.arrays import Ragged
from advertmill.llm.batches import map_sorted_groups
from advertmill.llm.joins import broadcast_or_salted_join
from advertmill.llm.shingles import (
    SIGNATURE_SIZE,
    SIGNATURE_TYPE,
    compute_intersection_sizes,
)
from advertmill.operators.merge import keep_last

BLOCK_SETS = 2_048
SHINGLES_PER_BLOCK = 2**20

_PAIR_BATCH_SIZE = 2**14


def assign_tiles(
    buckets_df: DataFrame, sets_df: DataFrame, cliques_df: DataFrame
) -> DataFrame:
    """Return one row per set and `tile`, with its `side`, `earlier` buckets and `sets_df` columns.

    Side 0 marks a block that is compared with itself; -1 and 1 mark two different blocks. Buckets
    are ordered by descending size, so that the first few cover nearly all pairs in a cluster. A
    set's clique precedes all of its buckets.
    """
    bucket_entry = F.expr("struct(-members AS rank, bucket, block, opponents)")
    clique_expr = "if(clique IS NULL, array(), array(xxhash64('clique', clique)))"
    return (
        _assign_blocks(buckets_df, cliques_df)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(bucket_entry)).alias("entries"),
            F.min("clique").alias("clique"),
        )
        .join(sets_df, "doc_id")
        .select("*", F.posexplode("entries").alias("place", "entry"))
        .select("*", "entry.*")
        .where("opponents > 0")
        .withColumn("other", F.expr("explode(sequence(0, opponents - 1))"))
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "tinyint(sign(block - other)) AS side",
            f"concat({clique_expr}, slice(entries.bucket, 1, place)) AS earlier",
            *sets_df.columns,
        )
    )


def screen(tiles_df: DataFrame, min_matches: int) -> DataFrame:
    """Prefilter each tile by MinHash similarity and drop the `signature` column.

    Keep the rows of candidate pairs whose signatures match in at least `min_matches` positions.
    """

    def filter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        left, right, pair_mask = _select_candidate_pairs(tile)
        values = Ragged.of_strings(tile["signature"]).values.view(SIGNATURE_TYPE)
        signatures = values.reshape(-1, SIGNATURE_SIZE)
        keep_mask = np.zeros(len(tile), bool)
        pair_indices = np.flatnonzero(pair_mask)
        for start in range(0, len(pair_indices), _PAIR_BATCH_SIZE):
            left_idx, right_idx = np.divmod(
                pair_indices[start : start + _PAIR_BATCH_SIZE], pair_mask.shape[1]
            )
            is_similar = (
                signatures[left][left_idx] == signatures[right][right_idx]
            ).sum(axis=1) >= min_matches
            keep_mask[left][left_idx[is_similar]] = keep_mask[right][
                right_idx[is_similar]
            ] = True
        return tile.drop_columns("signature").filter(keep_mask)

    return map_sorted_groups(
        tiles_df, "tile", "side", filter_tile, tiles_df.drop("signature").schema
    )


def verify(tiles_df: DataFrame, threshold: float) -> DataFrame:
    """Link the sets in each tile whose `shingles` have a Jaccard similarity of at least `threshold`.

    Return one row per linked set and tile. `linked` is the sum of its neighbours' `copies`, and
    `centre` is the smallest `doc_id` in its connected component within the tile.
    """

    def verify_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        left, right, pair_mask = _select_candidate_pairs(tile)
        intersections = _compute_tile_intersections(tile["shingles"], left, right)
        sizes = tile["shingles"].value_lengths().to_numpy()
        linked = pair_mask & (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= threshold
        )
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[left] += linked @ copies[right]
        link_counts[right] += copies[left] @ linked
        component_ids = _propagate_min_ids(
            tile["doc_id"].to_numpy(), linked, left, right
        )
        result = pa.record_batch(
            {"doc_id": tile["doc_id"], "centre": component_ids, "linked": link_counts}
        )
        return result.filter(link_counts > 0)

    return map_sorted_groups(
        tiles_df, "tile", "side", verify_tile, "doc_id long, centre long, linked long"
    )


def _assign_blocks(buckets_df: DataFrame, cliques_df: DataFrame) -> DataFrame:
    """Assign each bucket member a `block`, to be compared with the first `opponents` blocks.

    The largest clique in a bucket is its core. Core blocks are numbered last and are not compared
    with each other.
    """

    def count_blocks(members_expr: str, volume_expr: str) -> Column:
        required_blocks = f"ceil(greatest(({members_expr}) / {BLOCK_SETS}, ({volume_expr}) / {SHINGLES_PER_BLOCK}))"
        return F.expr(f"least({members_expr}, {required_blocks})")

    members_df = buckets_df.join(cliques_df, "doc_id", "left")
    clique_members_df = (
        buckets_df.select("bucket", "doc_id").join(cliques_df, "doc_id").distinct()
    )
    clique_sizes_df = clique_members_df.groupBy(
        "bucket", F.col("clique").alias("core")
    ).agg(F.count("*").alias("core_members"), F.sum("size").alias("core_volume"))
    cores_df = keep_last(clique_sizes_df, ["bucket"], ["core_members", "core"])
    hash_expr = "xxhash64(bucket, doc_id)"
    return (
        broadcast_or_salted_join(members_df, cores_df, "bucket")
        .fillna(0, ["core_members", "core_volume"])
        .withColumn("inner", count_blocks("core_members", "core_volume"))
        .withColumn(
            "outer", count_blocks("members - core_members", "volume - core_volume")
        )
        .selectExpr(
            "*",
            f"if(clique = core, outer + pmod({hash_expr}, inner), pmod({hash_expr}, outer)) AS block",
            "if(clique = core, outer, outer + inner) AS opponents",
        )
    )


def _select_candidate_pairs(tile: pa.RecordBatch) -> tuple[slice, slice, np.ndarray]:
    """Return a tile's left and right row slices and a mask of pairs that share no earlier bucket."""
    sides = tile["side"].to_numpy()
    left = slice(0, int((sides <= 0).sum()))
    right = slice(int((sides < 0).sum()), len(sides))
    pair_mask = _compute_tile_intersections(tile["earlier"], left, right) == 0
    return left, right, np.triu(pair_mask, 1) if left == right else pair_mask


def _compute_tile_intersections(
    sets: pa.Array, left: slice, right: slice
) -> np.ndarray:
    left_sets = Ragged.of_lists(sets[left])
    return compute_intersection_sizes(
        left_sets, left_sets if left == right else Ragged.of_lists(sets[right])
    )


def _propagate_min_ids(
    ids: np.ndarray, linked: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Find the minimum ID in each row's connected component by label propagation and pointer jumping."""
    sort_order = ids.argsort()
    labels = sort_order.argsort().astype(np.int32)
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        sentinel = np.int32(len(ids))
        for side, other_side, adjacency in (left, right, linked), (
            right,
            left,
            linked.T,
        ):
            min_neighbour_labels = np.where(
                adjacency, labels[other_side], sentinel
            ).min(axis=1, initial=sentinel)
            np.minimum.at(labels, sort_order[labels[side]], min_neighbour_labels)
        while (labels != (parent_labels := labels[sort_order[labels]])).any():
            labels = parent_labels
    return ids[sort_order[labels]]
