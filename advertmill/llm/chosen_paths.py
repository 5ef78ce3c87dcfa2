"""Chosen Path locality-sensitive hashing (LSH): similar sets share a bucket with high probability.

This implements the recursion of CPSJoin (Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join", 2018). Each set is represented by the (position, value) tokens of its MinHash
signature. A bucket samples 1 / threshold positions on average, and sets that share a sampled token
form a child bucket, so a pair at the threshold shares one child in expectation. Splitting stops
when a bucket is small, or so dense in similar pairs that splitting would only duplicate them. The
process is repeated independently until it reaches the target recall.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.llm.joins import broadcast_or_salted_join, with_ids
from advertmill.llm.shingles import SIGNATURE_SIZE, SIGNATURE_TYPE
from advertmill.scratch import checkpoint_to_parquet

# Count bucket sizes every three splits, since fewer tokens would cause too many random collisions.
_SPLITS_PER_PASS = 3
_DENSITY_SAMPLE_POSITIONS = 32
_DENSE_THRESHOLD_RATIO = 0.75


@dataclass(frozen=True)
class ChosenPathLSH:
    """Candidate generation for pairs with a Jaccard similarity of at least `threshold`.

    `recall` is a lower bound on the probability of finding a pair. The worst case is a pair exactly
    at the threshold whose buckets are split in all `passes`; recall is higher for more similar
    pairs and smaller buckets.
    """

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 250
    passes: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (
            0.3 <= self.threshold <= 1 and 0 < self.recall < 1 and self.passes >= 1
        ):
            raise ValueError(
                "need 0.3 <= threshold <= 1, 0 < recall < 1 and at least one pass"
            )

    @property
    def least_agreement(self) -> int:
        """Minimum matching signature positions per pair; uses 1% of the false-negative budget."""
        return bisect_right(
            list(accumulate(self._agreement_chances())), (1 - self.recall) / 100
        )

    @property
    def runs(self) -> int:
        """Minimum number of independent runs needed to reach the target recall."""
        outcomes = [
            (prob, 1 - self._survival(num_matches / SIGNATURE_SIZE))
            for num_matches, prob in enumerate(self._agreement_chances())
            if num_matches >= self.least_agreement
        ]
        recalls = (
            sum(prob * (1 - miss_prob**runs) for prob, miss_prob in outcomes)
            for runs in count()
        )
        return next(
            runs for runs, recall in enumerate(recalls) if recall >= self.recall
        )

    def buckets(self, sets_df: DataFrame) -> DataFrame:
        """Assign sets (`doc_id`, `size`, `signature`) to buckets, omitting singleton buckets.

        Each row is a set in a final bucket, with the bucket's set count (`members`) and total
        shingle count (`volume`). `bucket` is a hash of the member ids, so paths that contain the
        same sets get the same bucket id.
        """
        roots = F.expr(
            f"transform(sequence(1, {self.runs}), run -> xxhash64({self.seed}, run))"
        )
        sets_df = sets_df.select("doc_id", "size", "signature")
        active_df = sets_df.withColumn("path", F.explode(roots))
        final_dfs = []
        for passes_left in reversed(range(self.passes)):
            for _ in range(_SPLITS_PER_PASS):
                active_df = self._split(active_df)
            shared_df = _filter_shared_paths(active_df.drop("signature"))
            oversized_df = shared_df.where(F.col("members") > self.small_bucket).select(
                "doc_id", "path"
            )
            if not passes_left or oversized_df.isEmpty():
                break
            signatures_df = oversized_df.join(with_ids(sets_df, oversized_df), "doc_id")
            sparse_df = self._loose_paths(signatures_df)
            if sparse_df.isEmpty():
                break
            final_dfs.append(
                broadcast_or_salted_join(shared_df, sparse_df, "path")
                .where("loose IS NULL")
                .drop("loose")
            )
            active_df = (
                broadcast_or_salted_join(signatures_df, sparse_df, "path")
                .where("loose")
                .drop("loose")
            )
        return reduce(DataFrame.unionByName, final_dfs, shared_df).drop("path")

    def _split(self, paths_df: DataFrame) -> DataFrame:
        """Extend each path with the set's tokens at the positions sampled for that path."""
        extra_prob, min_branches = math.modf(1 / self.threshold)
        branches_sql = f"{int(min_branches)} + int(pmod(xxhash64(path), 1000000) < {round(extra_prob * 1e6)})"
        token_sql = _signature_value_sql(
            f"pmod(xxhash64(path, branch), {SIGNATURE_SIZE})"
        )
        return (
            paths_df.withColumn(
                "branch", F.expr(f"explode(sequence(1, {branches_sql}))")
            )
            .withColumn("path", F.expr(f"xxhash64(path, branch, {token_sql})"))
            .drop("branch")
        )

    def _loose_paths(self, signatures_df: DataFrame) -> DataFrame:
        """Return the paths with low mean pairwise similarity, which are worth splitting further.

        Each token is hashed to a random sign. The mean product of two sets' signs estimates their
        similarity, so the mean over all pairs can be derived from the sign sums without a self-join.
        """
        signs = (
            f"1 - 2 * (hash(path, {_signature_value_sql(position)}) & 1)"
            for position in range(_DENSITY_SAMPLE_POSITIONS)
        )
        squares_sql = " + ".join(f"pow(sum({sign}), 2)" for sign in signs)
        pair_sum_sql = f"({squares_sql}) / {_DENSITY_SAMPLE_POSITIONS} - count(*)"
        limit_sql = (
            f"{_DENSE_THRESHOLD_RATIO * self.threshold}D * count(*) * (count(*) - 1)"
        )
        flagged_df = signatures_df.groupBy("path").agg(
            F.expr(f"{pair_sum_sql} < {limit_sql} AS loose")
        )
        return checkpoint_to_parquet(flagged_df.where("loose"))

    def _agreement_chances(self) -> list[float]:
        """Return the binomial PMF of matching signature positions for a pair at the threshold."""
        n, p = SIGNATURE_SIZE, self.threshold
        return [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]

    def _survival(self, match_rate: float) -> float:
        """Return the probability that a pair still shares a bucket at maximum depth in one run."""
        (extra_prob, min_branches), survival_prob = math.modf(1 / self.threshold), 1.0
        for _ in range(self.passes * _SPLITS_PER_PASS):
            miss_prob = 1 - match_rate * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_prob + extra_prob * miss_prob
            )
        return survival_prob


def _signature_value_sql(position: int | str) -> str:
    width = SIGNATURE_TYPE.itemsize
    return f"substring(signature, int({position}) * {width} + 1, {width})"


def _filter_shared_paths(paths_df: DataFrame) -> DataFrame:
    """Keep (`doc_id`, `path`) rows for paths with multiple sets, adding bucket ids and sizes."""
    stats_df = paths_df.groupBy("path").agg(
        F.count("*").alias("members"),
        F.sum("size").alias("volume"),
        F.bit_xor(F.xxhash64("doc_id")).alias("bucket"),
    )
    joined_df = broadcast_or_salted_join(
        paths_df.drop("size"),
        checkpoint_to_parquet(stats_df.where("members > 1")),
        "path",
    )
    return checkpoint_to_parquet(joined_df.where("members IS NOT NULL"))
