"""Near-duplicate detection via a self-join on the Jaccard similarity of word shingles.

1. A MinHash signature is computed map-side for each text. Texts with identical shingle sets are
   exact duplicates and are collapsed to one representative, however many there are.
2. `chosen_paths` assigns the signatures to LSH buckets.
3. `tiles` compares the signatures within each bucket. Only documents in a candidate pair are read
   again and verified against their exact shingle sets, so there are no false positives.
   `cliques` skips these pairwise comparisons for very large groups of near-duplicates.
4. Matching pairs are grouped into clusters by distributed connected components.

Intermediate tables are written to the shared checkpoint directory, so losing an executor only
reruns its own tasks. All except the two that the result depends on are deleted at the end.
"""

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.llm.arrays import Ragged
from advertmill.llm.batches import sanitize_text, with_arrow_columns
from advertmill.llm.chosen_paths import ChosenPathLSH
from advertmill.llm.cliques import build_clique_edges, find_cliques
from advertmill.llm.joins import broadcast_or_salted_join, with_ids, without_ids
from advertmill.llm.shingles import build_shingle_sets, compute_minhash_signatures
from advertmill.llm.tiles import assign_tiles, screen, verify
from advertmill.operators.graph import connected_components
from advertmill.operators.merge import keep_first
from advertmill.scratch import checkpoint_to_parquet, transient_tables

# The 128 MinHash passes over a slice's shingles are fastest when the slice fits in the CPU cache.
_SLICE_SIZE = 2**19


def jaccard_join(
    docs: DataFrame, lsh: ChosenPathLSH = ChosenPathLSH(), shingle_size: int = 5
) -> DataFrame:
    """Return one row per `doc_id` with `n_links`, the number of other documents that meet the
    similarity threshold, and `class_id`, the smallest id in its connected component.

    Words are lowercased before comparison. A text with fewer than `shingle_size` words forms a
    single shingle, so null, empty and blank texts are duplicates of each other. Long texts are not
    truncated. The threshold is inclusive. Rows sharing an id are counted in `n_rows` and treated as
    one document, using the text with the smallest digest. Rows with a null id are dropped, and
    other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    id_aggs = F.min("digest").alias("digest"), F.count("*").alias("n_rows")
    digest_aggs = F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    with transient_tables(docs.sparkSession):
        sketches = _compute_sketches(texts, shingle_size)
        doc_digests = checkpoint_to_parquet(
            sketches.groupBy("doc_id").agg(*id_aggs), lasting=True
        )
        unique_docs = checkpoint_to_parquet(
            doc_digests.groupBy("digest").agg(*digest_aggs)
        )
        unique_sketches = checkpoint_to_parquet(
            _join_and_deduplicate(unique_docs, sketches)
        )
        edges = _find_similar_pairs(unique_sketches, texts, lsh, shingle_size)
        clusters = checkpoint_to_parquet(
            _assign_clusters(unique_docs, edges), lasting=True
        )
    return broadcast_or_salted_join(doc_digests, clusters, "digest").selectExpr(
        "doc_id",
        "nvl(class_id, doc_id) AS class_id",
        "nvl(n_links, 0) AS n_links",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, lsh: ChosenPathLSH = ChosenPathLSH(), shingle_size: int = 5
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest `doc_id` per `jaccard_join` cluster.

    Ties are broken by the smallest text. All columns, and all rows with a null id, are preserved.
    """
    clusters = jaccard_join(docs, lsh, shingle_size)
    duplicates = checkpoint_to_parquet(
        clusters.where("doc_id != class_id OR n_rows > 1")
    )
    deduped = without_ids(docs, duplicates)
    tied_ids = duplicates.where("doc_id = class_id")
    if tied_ids.isEmpty():
        return deduped
    tied_rows = with_ids(docs, tied_ids).selectExpr(
        "doc_id", "text", "struct(*) AS whole"
    )
    candidates = tied_rows.withColumn("tie_break", F.to_json("whole"))
    return deduped.unionByName(
        keep_first(candidates, ["doc_id"], ["text", "tie_break"]).select("whole.*")
    )


def _find_similar_pairs(
    sketches: DataFrame, texts: DataFrame, lsh: ChosenPathLSH, shingle_size: int
) -> DataFrame:
    """Return the similarity edges between distinct shingle sets, in the `tiles.verify` schema."""

    def join_shingles(df: DataFrame) -> DataFrame:
        shingles = _compute_shingles(with_ids(texts, df), shingle_size)
        return _join_and_deduplicate(
            df.join(sketches.drop("signature"), "doc_id"), shingles
        )

    buckets = lsh.buckets(sketches)
    cliques = find_cliques(buckets, join_shingles, lsh.threshold)
    tiles = assign_tiles(
        buckets, with_ids(sketches.select("doc_id", "signature"), buckets), cliques
    )
    candidates = checkpoint_to_parquet(screen(tiles, lsh.least_agreement))
    verified = verify(join_shingles(candidates), lsh.threshold)
    return checkpoint_to_parquet(verified.union(build_clique_edges(cliques)))


def _assign_clusters(unique_docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `class_id` and `n_links` for each `digest` that has an exact or near duplicate."""
    roots = connected_components(
        edges.selectExpr("doc_id AS source", "centre AS target")
    )
    link_counts = edges.groupBy("doc_id").agg(F.sum("linked").alias("linked"))
    return (
        unique_docs.join(
            roots.toDF("doc_id", "root").join(link_counts, "doc_id"), "doc_id", "left"
        )
        .withColumn("n_links", F.expr("copies - 1 + nvl(linked, 0)"))
        .where("n_links > 0")
        .selectExpr("digest", "nvl(root, doc_id) AS class_id", "n_links")
    )


def _join_and_deduplicate(df: DataFrame, text_features: DataFrame) -> DataFrame:
    """Join `df` to the deduplicated `text_features`. Both steps share a single shuffle."""
    join_keys = ["doc_id", "digest"]
    return df.join(text_features.dropDuplicates(join_keys), join_keys)


def _compute_sketches(texts: DataFrame, shingle_size: int) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> tuple:
        sets = build_shingle_sets(batch, shingle_size)
        return (
            _compute_digests(sets),
            sets.lengths,
            [row.tobytes() for row in compute_minhash_signatures(sets)],
        )

    schema = "digest binary, size long, signature binary"
    sketches = with_arrow_columns(
        texts, sanitize_text(), sketch_batch, schema, _SLICE_SIZE
    )
    return checkpoint_to_parquet(sketches.drop("text"))


def _compute_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> tuple:
        sets = build_shingle_sets(batch, shingle_size)
        return (
            _compute_digests(sets),
            Ragged(sets.values.view("int64"), sets.offsets).to_lists(),
        )

    schema = "digest binary, shingles array<bigint>"
    return with_arrow_columns(texts, sanitize_text(), shingle_batch, schema).drop(
        "text"
    )


def _compute_digests(sets: Ragged) -> list[bytes]:
    return [blake2b(sets[row], digest_size=16).digest() for row in range(len(sets))]
