"""Test fingerprints against a reference implementation and similarity against exact Jaccard."""

from statistics import mean

import pytest
import xxhash
from pyspark.sql import functions as F

from advertmill.llm.fingerprints import Fingerprinter, to_hex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_prose,
)
from tests.llm.exact import jaccard_similarity, shingles, words
from tests.support import create_df


def compute_spark_hash(*parts: bytes) -> int:
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state - 2**64 * (state >= 2**63)


def compute_reference_fingerprint(
    text: str | None, fingerprinter: Fingerprinter
) -> str:
    tokens = [word.encode() for word in words((text or "").lower())]
    min_hashes = {}
    for start in range(max(len(tokens) - 4, 1)):
        hash_value = (
            compute_spark_hash(
                fingerprinter.seed.to_bytes(4, "little"), *tokens[start : start + 5]
            )
            & -2
        )
        bin_index = (hash_value + 2**63) * fingerprinter.bins >> 64
        min_hashes[bin_index] = min(hash_value, min_hashes.get(bin_index, hash_value))
    bits = ""
    for bin_index, probes in enumerate(fingerprinter.probe_sequences()):
        hash_value = next(
            min_hashes[probe] for probe in (bin_index, *probes) if probe in min_hashes
        )
        rehashed = compute_spark_hash(
            hash_value.to_bytes(8, "little", signed=True),
            bin_index.to_bytes(4, "little"),
        )
        bits += f"{rehashed % 2**fingerprinter.bits:0{fingerprinter.bits}b}"
    return f"{int(bits, 2):0{len(bits) // 4}x}"


def compute_similarities(
    spark, pairs: list[tuple], fingerprinter: Fingerprinter
) -> list[float]:
    pairs_df = create_df(
        spark, "doc_id long, a string, b string", ((n, *p) for n, p in enumerate(pairs))
    )
    fingerprints_df = pairs_df.withColumns(
        {name: fingerprinter.fingerprint(name) for name in "ab"}
    )
    return collect_by_doc_id(
        fingerprints_df.withColumn("likeness", fingerprinter.likeness("a", "b")),
        "likeness",
    )


@pytest.mark.parametrize(
    "settings", [Fingerprinter(), Fingerprinter(64, 1, seed=3), Fingerprinter(2, 32)]
)
def test_fingerprints_match_reference(spark, settings):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(size, size) for size in (4, 5, 6, 30, 300, 3_000)),
    ]
    fingerprints_df = settings.add_fingerprints(create_documents_df(spark, texts))
    expected = [compute_reference_fingerprint(text, settings) for text in texts]
    assert (
        collect_by_doc_id(
            fingerprints_df.withColumn("hex", to_hex("fingerprint")), "hex"
        )
        == expected
    )


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("size", [20, 1_000])
def test_similarity_is_unbiased_jaccard_estimate(spark, bits, size):
    pairs = [
        (text := generate_prose(n, size), replace_random_words(text, size // 20, n))
        for n in range(300)
    ]
    estimates = compute_similarities(spark, pairs, Fingerprinter(bits=bits))
    errors = [
        estimate - jaccard_similarity(*map(shingles, pair))
        for estimate, pair in zip(estimates, pairs)
    ]
    assert abs(mean(errors)) < 0.015 and mean(map(abs, errors)) < 0.06


def test_similarity_of_equal_and_unrelated_texts(spark):
    fingerprinter = Fingerprinter()
    equal_pairs = [
        (None, ""),
        ("", " \n"),
        ("One  two", "one\ttwo "),
        (generate_prose(1), generate_prose(1)),
    ]
    assert compute_similarities(spark, equal_pairs, fingerprinter) == [1.0] * 4
    unrelated_scores = compute_similarities(
        spark, [(f"a{n}", f"b{n}") for n in range(300)], fingerprinter
    )
    assert min(unrelated_scores) == 0 and max(unrelated_scores) < 0.1
    null_fingerprint = F.lit(None).cast("array<bigint>")
    assert (
        spark.range(1)
        .select(fingerprinter.likeness(null_fingerprint, null_fingerprint))
        .first()[0]
        is None
    )


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, capsys):
    texts_df = spark.range(3).selectExpr("string(id) AS text")
    Fingerprinter().add_fingerprints(texts_df).explain()
    plan = capsys.readouterr().out
    assert "xxhash64" in plan and "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(("bins", "bits"), [(100, 4), (64, 3), (8, 4)])
def test_rejects_sizes_that_cannot_be_bit_packed(bins, bits):
    with pytest.raises(ValueError):
        Fingerprinter(bins, bits)
