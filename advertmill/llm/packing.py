"""Packing of documents into training sequences of several allowed lengths.

Documents are split into pieces only if they exceed the maximum sequence length. Pieces are packed
with best-fit decreasing for variable bin sizes and costs (Crainic et al., 2011): each piece goes
into the open sequence with the tightest fit. If none has capacity, a new sequence is opened with
the lowest cost per token among the lengths that fit. Finally, each sequence is downsized to the
cheapest length that holds its contents. Pieces are hash-partitioned into bounded shards that are
packed independently. All shards have the same length distribution, so sharding wastes only about
one short sequence per shard.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.operators.skew import salted_lookup_join
from advertmill.scratch import checkpoint_to_parquet

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PLACEMENTS_SCHEMA = (
    "doc_id long, token_start long, n_tokens long, "
    "sequence_id long, sequence_offset long, sequence_length long, doc_tokens long"
)


def estimate_training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_span: float = 49_152,
) -> dict[int, float]:
    """Estimate the cost of one sequence of each length, in units of per-token feed-forward compute.

    Each sequence has a fixed `overhead`. `attention_span` is the length at which attention costs as
    much as the rest of the model. With the defaults, the cost per token is lowest at length 2,048.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


def pack_documents(
    docs: DataFrame, costs: Mapping[int, float] | None = None, shard_pieces: int = 4_096
) -> DataFrame:
    """Plan the packing of `docs` (`doc_id`, `n_tokens`), given the cost of each allowed length.

    Returns one row per piece: `n_tokens` tokens of `doc_id`, starting at `token_start`, are placed
    at `sequence_offset` in sequence `sequence_id` of length `sequence_length`. `doc_tokens` is the
    document's total token count. Documents with a null or non-positive count are skipped. Duplicate
    rows and rows with a null id are packed like any other. Pieces of equal length are ordered by
    id, and other columns are ignored.
    """
    costs = dict(estimate_training_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and each must be positive"
        )
    max_length = max(costs)

    # Number duplicate rows so that their pieces hash evenly across shards.
    doc_sizes = checkpoint_to_parquet(
        docs.selectExpr("bigint(doc_id) AS doc_id", "bigint(n_tokens) AS n_tokens")
        .where("n_tokens > 0")
        .groupBy("doc_id", "n_tokens")
        .count()
    )
    n_pieces = (
        doc_sizes.agg(F.expr(f"sum(count * ceil(n_tokens / {max_length}))")).first()[0]
        or 1
    )
    n_shards = math.ceil(n_pieces / shard_pieces)
    pieces = (
        doc_sizes.withColumn(
            "first", F.expr(f"explode(sequence(1, count, {shard_pieces}))")
        )
        .withColumn("last", F.expr(f"least(count, first + {shard_pieces - 1})"))
        .withColumn("copy", F.explode(F.sequence("first", "last")))
        .withColumn(
            "token_start", F.expr(f"explode(sequence(0, n_tokens - 1, {max_length}))")
        )
        .selectExpr(
            "doc_id",
            "token_start",
            f"least(n_tokens - token_start, {max_length}) AS n_tokens",
            "n_tokens AS doc_tokens",
            f"pmod(xxhash64(doc_id, n_tokens, copy, token_start), {n_shards}) AS shard",
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "token_start", "doc_tokens")
        ]
        ordered = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
        base_id = shard["shard"][0].as_py() << 32
        bin_ids, offsets, lengths = best_fit_decreasing(
            ordered["n_tokens"].to_pylist(), costs
        )
        return (
            ordered.select(["doc_id", "token_start", "n_tokens"])
            .append_column("sequence_id", [[base_id + bin_id for bin_id in bin_ids]])
            .append_column("sequence_offset", [offsets])
            .append_column("sequence_length", [[lengths[bin_id] for bin_id in bin_ids]])
            .append_column("doc_tokens", ordered["doc_tokens"])
        )

    return pieces.groupBy("shard").applyInArrow(pack_shard, _PLACEMENTS_SCHEMA)


def build_packed_sequences(
    placements: DataFrame, docs: DataFrame, pad_id: int
) -> DataFrame:
    """Build the sequences planned by `pack_documents` from `docs` (`doc_id`, `ids`).

    Returns one row per `sequence_id` with its padded `ids` and its ordered `pieces`: the
    `sequence_offset`, `n_tokens` and `doc_id` that a data loader needs for the attention mask. If
    several rows share an id and length, all their placements use the smallest `ids`. The join on
    id is null-safe. Documents without a placement, such as null or empty ones, and other columns
    are ignored. A piece with no matching document is filled with padding to preserve the offsets.
    """
    tokens = (
        docs.where("size(ids) > 0")
        .groupBy(
            F.col("doc_id").cast("long").alias("owner"), F.size("ids").alias("size")
        )
        .agg(F.min("ids").alias("ids"))
    )
    piece_tokens = F.slice(
        "ids", F.expr("int(token_start + 1)"), F.expr("int(n_tokens)")
    )
    fallback_padding = F.array_repeat(F.lit(pad_id), F.expr("int(n_tokens)"))
    join_key = F.expr("struct(doc_id AS owner, int(doc_tokens) AS size)")
    keyed_placements = checkpoint_to_parquet(placements).withColumn("key", join_key)
    lookup = tokens.selectExpr("struct(owner, size) AS key", "ids")
    sequences = (
        salted_lookup_join(keyed_placements, lookup, "key", spread_by=["sequence_id"])
        .withColumn("ids", F.coalesce(piece_tokens, fallback_padding))
        .withColumn("place", F.struct("sequence_offset", "n_tokens", "doc_id"))
        .groupBy("sequence_id", "sequence_length")
        .agg(F.sort_array(F.collect_list(F.struct("place", "ids"))).alias("pieces"))
        .withColumn("ids", F.flatten("pieces.ids"))
    )
    padding = F.array_repeat(F.lit(pad_id), F.expr("int(sequence_length - size(ids))"))
    return sequences.select(
        "sequence_id",
        F.concat("ids", padding).alias("ids"),
        F.col("pieces.place").alias("pieces"),
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Bin-pack descending `sizes`. Return each item's bin id and offset, and each bin's length."""
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    bin_ids = []
    offsets = []
    loads = []
    open_bins = []
    for size in sizes:
        best_fit = bisect_left(open_bins, (size, 0))
        if best_fit < len(open_bins):
            free, bin_id = open_bins.pop(best_fit)
        else:
            free = next(length for length in by_unit_cost if length >= size)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free > size:
            insort(open_bins, (free - size, bin_id))
    bin_lengths = [
        next(length for length in by_cost if length >= load) for load in loads
    ]
    return bin_ids, offsets, bin_lengths
