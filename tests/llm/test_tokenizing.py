"""Tests comparing token counting, encoding and decoding with the tokenizers library."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from advertmill.llm import queries
from advertmill.llm.arrays import Ragged
from advertmill.llm.encoding import SpeculativeEncoder, decode, encode
from advertmill.llm.token_counts import TokenCounter, count_tokens
from advertmill.llm.vocabulary import (
    Vocabulary,
    load_vocabulary,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    get_sample_data_dir,
    load_sample_texts,
    generate_random_texts,
)
from tests.support import create_df

TEXT_FRAGMENTS = [
    *("'s", "'t", "'re", "'ll", "'", "'S", " ", "  ", "\n", "\r\n", " ", "　", "\x1c"),
    *(
        "a",
        "the",
        "İ",
        "ΣΑΣ",
        "é",
        "é",
        "ẞ",
        "1",
        "23",
        "²",
        "!",
        ".",
        "😀",
        "漢字",
        "\0",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|end", "oftext|>", "</w>"),
    *("aaaa", "=" * 150, "ab" * 90),
]
EVERY_97TH_CHARACTER = "".join(
    chr(c) for c in range(0, 0x32000, 97) if not 0xD800 <= c < 0xE000
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *generate_random_texts(TEXT_FRAGMENTS, 3_000),
    EVERY_97TH_CHARACTER,
]


@pytest.fixture(scope="module", params=[queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def path(request):
    return resolve_tokenizer_path(request.param)


def encode_with_reference_tokenizer(
    tokenizer_path: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer, texts = Tokenizer.from_file(tokenizer_path), [
        text or "" for text in texts
    ]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def build_small_tokenizer_config(merges: list[tuple[str, str]]) -> dict:
    config = json.loads(
        Path(resolve_tokenizer_path(queries.BYTE_TOKENIZER)).read_text("utf-8")
    )
    tokens = [*list(config["model"]["vocab"])[:256], *map("".join, merges)]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    return config | {"added_tokens": []}


def test_token_counts_match_reference_tokenizer(spark, path):
    actual = collect_by_doc_id(
        count_tokens(create_documents_df(spark, TEXTS), path), "n_bytes", "n_tokens"
    )
    byte_counts = [len((text or "").encode()) for text in TEXTS]
    assert actual == list(
        zip(byte_counts, map(len, encode_with_reference_tokenizer(path, TEXTS)))
    )


def test_encode_and_decode_match_reference_tokenizer(spark, path):
    expected_ids = encode_with_reference_tokenizer(path, TEXTS)
    expected_texts = Tokenizer.from_file(path).decode_batch(
        expected_ids, skip_special_tokens=False
    )
    result_df = decode(encode(create_documents_df(spark, TEXTS), path), path)
    assert collect_by_doc_id(result_df, "ids", "decoded") == list(
        zip(expected_ids, expected_texts)
    )


def test_decode_handles_arbitrary_token_ids(spark, path):
    token_ids = [
        None,
        [],
        [None, 300, -1, 10**6],
        [127],
        random.Random(1).sample(range(49_000), 500),
    ]
    df = create_df(spark, "doc_id long, ids array<int>", enumerate(token_ids))
    valid_ids = [[], [], [300], *token_ids[3:]]
    expected = Tokenizer.from_file(path).decode_batch(
        valid_ids, skip_special_tokens=False
    )
    assert collect_by_doc_id(decode(df, path), "decoded") == expected


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges():
    vocabulary = Vocabulary(
        build_small_tokenizer_config([("b", "c"), ("a", "b"), ("ab", "c")])
    )
    counter = TokenCounter(vocabulary)
    texts = pa.array(["ab", "abc"])
    assert b"abc" not in counter.whole_tokens.to_pylist()
    assert counter.count(texts).tolist() == [1, 2]
    assert SpeculativeEncoder(vocabulary).encode(texts).lengths.tolist() == [1, 2]


def test_bpe_merge_runs_only_on_words_that_miss_fast_path(monkeypatch):
    vocabulary = Vocabulary(build_small_tokenizer_config([("b", "c"), ("a", "b")]))
    counter = TokenCounter(vocabulary)
    encoder = SpeculativeEncoder(vocabulary)
    original_merge = vocabulary.merge
    merge_input_sizes = []

    def merge_spy(words: Ragged) -> Ragged:
        merge_input_sizes.append(len(words.values))
        return original_merge(words)

    monkeypatch.setattr(vocabulary, "merge", merge_spy)
    texts = pa.array(["ab", "bc", "abc", "bcab"])
    counter.count(texts)
    encoder.encode(texts)
    assert merge_input_sizes == [len("abc") + len("bcab"), len("abc")]


def test_token_pair_is_compatible_iff_it_reencodes_to_itself(path):
    vocabulary = load_vocabulary(path)
    pairs = np.random.default_rng(1).integers(2_000, size=(20_000, 2))
    words = Ragged.of_lengths(pairs.ravel(), [2] * len(pairs)).substitute(
        vocabulary.spellings()
    )
    merged = vocabulary.merge(words).to_lists().to_pylist()
    expected = [tokens == pair for tokens, pair in zip(merged, pairs.tolist())]
    assert SpeculativeEncoder(vocabulary).compatible(*pairs.T).tolist() == expected
    assert 0 < sum(expected) < len(expected)


def test_rejects_unsupported_tokenizer_configs():
    with pytest.raises(ValueError, match="unsupported"):
        Vocabulary(build_small_tokenizer_config([]) | {"normalizer": {"type": "NFKD"}})
    with pytest.raises(ValueError, match="ranked after"):
        SpeculativeEncoder(
            Vocabulary(build_small_tokenizer_config([("ab", "c"), ("a", "b")]))
        )


def test_token_counts_query(spark):
    counts = map(
        len,
        encode_with_reference_tokenizer(
            resolve_tokenizer_path(queries.BYTE_TOKENIZER), load_sample_texts()
        ),
    )
    result_df = queries.token_counts(spark, get_sample_data_dir())
    assert collect_by_doc_id(result_df, "n_tokens", "over_limit") == [
        (count, count > 1024) for count in counts
    ]


def test_round_trip_digests_query(spark):
    def compute_sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer_path = resolve_tokenizer_path(queries.WORD_TOKENIZER)
    token_ids = encode_with_reference_tokenizer(tokenizer_path, load_sample_texts())
    texts = Tokenizer.from_file(tokenizer_path).decode_batch(
        token_ids, skip_special_tokens=False
    )
    serialized_ids = (" ".join(map(str, ids)) for ids in token_ids)
    expected = list(
        zip(
            map(len, token_ids),
            map(compute_sha256, serialized_ids),
            map(compute_sha256, texts),
        )
    )
    result_df = queries.round_trip_digests(spark, get_sample_data_dir())
    assert (
        collect_by_doc_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )
