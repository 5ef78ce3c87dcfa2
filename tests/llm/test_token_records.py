"""Tests for token records: lossless round trip, on-disk format and corruption detection."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from advertmill.llm import queries
from advertmill.llm.token_records import (
    INDEX_ENTRY_DTYPE,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from advertmill.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_prose,
    get_sample_data_dir,
    load_sample_texts,
)
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("as_on_large_data")

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a  <|endoftext|>b's",
    *(generate_prose(seed, seed) for seed in range(200)),
]


def compute_expected_token_ids(
    texts, end_id=2, tokenizer_name=queries.BYTE_TOKENIZER
) -> list[list[int]]:
    tokenizer, texts = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name)), [
        text or "" for text in texts
    ]
    return [
        [*encoding.ids, end_id]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def write(
    docs_df, output_dir, end_id=2, tokenizer_name=queries.BYTE_TOKENIZER, **options
) -> str:
    write_token_records(
        docs_df,
        str(output_dir),
        resolve_tokenizer_path(tokenizer_name),
        end_id,
        **options,
    )
    return str(output_dir)


@pytest.mark.parametrize(
    ("end_id", "name"), [(2, queries.BYTE_TOKENIZER), (70_000, queries.WORD_TOKENIZER)]
)
def test_records_round_trip_in_order_and_shuffled(spark, tmp_path, end_id, name):
    docs_df = create_documents_df(spark, TEXTS).repartition(3)
    output_dir = write(docs_df, tmp_path / "a folder", end_id, name, shard_bytes=5_000)
    ids = compute_expected_token_ids(TEXTS, end_id, name)
    start_offsets = accumulate(map(len, ids), initial=0)
    assert collect_by_doc_id(
        read_token_records(spark, output_dir), "start", "ids"
    ) == list(zip(start_offsets, ids))

    shuffled, same_seed, other_seed = (
        read_shuffled(spark, output_dir, seed).collect() for seed in (1, 1, 2)
    )
    assert shuffled == same_seed and [row.doc_id for row in shuffled] != [
        row.doc_id for row in other_seed
    ]
    assert [row.ids for row in sorted(shuffled)] == ids


def test_files_match_documented_layout(spark, tmp_path):
    def compute_masked_crc(data: bytes) -> bytes:
        crc = zlib.crc32(data)
        return struct.pack("<I", ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32)

    write(create_documents_df(spark, TEXTS), tmp_path)
    frames = []
    for doc_id, ids in enumerate(compute_expected_token_ids(TEXTS)):
        payload = struct.pack(f"<q{len(ids)}H", doc_id, *ids)
        length = struct.pack("<Q", len(payload))
        frames.append(
            length + compute_masked_crc(length) + payload + compute_masked_crc(payload)
        )
    shards = sorted(tmp_path.glob("*.rec"))
    assert len(shards) > 1 and b"".join(
        shard.read_bytes() for shard in shards
    ) == b"".join(frames)
    for shard in shards:
        for doc_id, offset, size in np.fromfile(
            shard.with_suffix(".idx"), INDEX_ENTRY_DTYPE
        ):
            assert shard.read_bytes()[offset : offset + size] == frames[doc_id]


def test_handles_duplicate_ids_null_ids_and_empty_input(spark, tmp_path):
    rows = [
        (5, "b", 1),
        (5, "a", 1),
        (5, "a", 1),
        (None, "lost", 1),
        (-(2**63), None, 1),
    ]
    docs_df = create_df(spark, f"{DOCUMENT_SCHEMA}, shard long", rows)
    a_ids, b_ids = compute_expected_token_ids("ab")
    expected = [(-(2**63), 0, [2]), (5, 1, a_ids), (5, 3, a_ids), (5, 5, b_ids)]
    assert_same_rows(
        read_token_records(spark, write(docs_df, tmp_path / "some")), expected
    )
    assert read_token_records(
        spark, write(docs_df.limit(0), tmp_path / "none")
    ).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(docs_df, tmp_path / "some")


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    output_dir = write(create_documents_df(spark, ["one"]), tmp_path)
    (shard,) = tmp_path.glob("*.rec")
    shard.with_stem(shard.stem[:-4]).write_bytes(shard.read_bytes()[:-1])
    assert read_token_records(spark, output_dir).count() == 1


@pytest.mark.parametrize("damage", ["length", "payload", "cut", "missing"])
def test_detects_corrupt_records(spark, tmp_path, damage):
    output_dir = write(create_documents_df(spark, ["some words"]), tmp_path)
    (shard,) = tmp_path.glob("*.rec")
    # Deliberately corrupt the shard file.
    data = shard.read_bytes()
    corrupted = {
        "length": b"\x7f" + data[1:],
        "payload": data[:20] + b"\xff" + data[21:],
    }
    shard.write_bytes((corrupted | {"cut": data[:-2], "missing": b""})[damage])
    for records_df in (
        read_token_records(spark, output_dir),
        read_shuffled(spark, output_dir, seed=1),
    ):
        with pytest.raises(PythonException, match="CorruptRecordError"):
            records_df.collect()


def test_token_record_digests_query(spark):
    token_ids = compute_expected_token_ids(load_sample_texts())
    checksums = (zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids)
    expected = zip(
        accumulate(map(len, token_ids), initial=0), map(len, token_ids), checksums
    )
    result_df = queries.token_record_digests(spark, get_sample_data_dir())
    assert collect_by_doc_id(result_df, "start", "n_tokens", "ids_crc32") == list(
        expected
    )
