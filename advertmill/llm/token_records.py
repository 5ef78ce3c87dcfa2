"""Read and write token ids as checksummed, length-delimited records for training data loaders.

A dataset is a directory of shards plus a `manifest`. All integers are little-endian.

    <shard>.rec   records in ascending doc_id order, each framed as
                      uint64 length | uint32 check(length) | payload | uint32 check(payload)
                  with the payload  int64 doc_id | token ids of `id_bytes` bytes each
    <shard>.idx   per record: int64 doc_id | uint64 offset | uint64 frame size
    manifest/     Parquet, one row per shard; `shard_no` orders the shards by doc_id

`check` is zlib's CRC-32, masked so that it stays reliable on data with embedded checksums. Each
task attempt writes uniquely named files, which become part of the dataset only once Spark commits
the manifest. Files from failed or duplicate attempts are therefore never read. Tasks access the
directory through PyArrow filesystems: shared mounts, HDFS, S3 and GCS.
"""

import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from advertmill.llm.arrays import Ragged
from advertmill.llm.batches import SLICE_SIZE, iter_bounded_slices, sanitize_text
from advertmill.llm.pretokens import PreTokenizer
from advertmill.llm.vocabulary import (
    TOKENIZER_SLICE_SIZE,
    load_vocabulary,
    bytes_to_token,
)
from advertmill.operators.skew import running_total
from advertmill.sources.folders import HadoopPath

INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("size", "<u8")])

_MANIFEST_SCHEMA = (
    "shard_no long, shard string, id_bytes long, records long, tokens long"
)
_INDEX_ENTRIES_SCHEMA = (
    "shard_no long, shard string, id_bytes long, offset long, size long"
)
_LENGTH_BYTES = 8
_CHECK_BYTES = 4
_DOC_ID_BYTES = 8
_MASK_DELTA = 0xA282EAD8
_BUFFER_SIZE = 2**20
_MAX_CACHED_IDS = 2_000_000


class CorruptRecordError(ValueError):
    """Raised when a shard is truncated, fails a checksum or does not match the manifest."""


def write_token_records(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    shard_bytes: int = 2**28,
) -> None:
    """Encode texts with the tokenizers library and write one record per row, ending in `eos_id`.

    A null or empty text is encoded as just `eos_id`, and texts are never split across records. Rows
    with the same `doc_id` each get a record, ordered by text. Rows with a null `doc_id` are dropped
    and other columns are ignored. Empty input produces an empty manifest. Fails if the dataset
    already exists.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    tokenizer_json = Path(tokenizer_path).read_bytes()
    pre_tokenizer = vocabulary.pre_tokenizer
    if not 0 <= eos_id < 2**31:
        raise ValueError("end_id must be a token id")
    id_bytes = 2 if max(vocabulary.size - 1, eos_id) < 2**16 else 4
    root = HadoopPath(docs.sparkSession, output_dir).address()

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(Tokenizer.from_buffer(tokenizer_json), pre_tokenizer)
        payloads = _encode_payloads(batches, encoder, eos_id, id_bytes)
        for shard_no, first in enumerate(
            payloads, start=TaskContext.get().partitionId() << 32
        ):
            shard = f"{shard_no:016x}-{uuid.uuid4().hex}"
            sizes = _write_shard(root, shard, chain([first], payloads), shard_bytes)
            n_tokens = (sum(sizes) - _DOC_ID_BYTES * len(sizes)) // id_bytes
            row = {"shard_no": shard_no, "shard": shard, "id_bytes": id_bytes}
            yield pa.RecordBatch.from_pylist(
                [row | {"records": len(sizes), "tokens": n_tokens}]
            )

    # Range partitioning samples its input, so encode afterwards to avoid tokenizing texts twice.
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text()).where(
        "doc_id IS NOT NULL"
    )
    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_df.mapInArrow(write_shards, _MANIFEST_SCHEMA).write.parquet(
        f"{root}/manifest"
    )


def read_token_records(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read and verify all records, returning `doc_id`, `start` (global token offset) and `ids`.

    If `packed` is true, `ids` is a binary column of uint32 values instead of an array.
    """
    root = HadoopPath(spark, input_dir).address()
    shards = running_total(
        _read_manifest(spark, root), F.col("tokens"), order=["shard_no"]
    )

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        manifest_rows = (shard for batch in batches for shard in batch.to_pylist())
        records = chain.from_iterable(
            _scan_shard(root, shard) for shard in manifest_rows
        )
        return _to_record_batches(records, "start", packed)

    return _repartition_shards(shards).mapInArrow(
        scan_shards, _record_schema("start", packed)
    )


def read_shuffled(
    spark: SparkSession, input_dir: str, seed: int, packed: bool = False
) -> DataFrame:
    """Read the `doc_id` and `ids` of all records, ordered by a pseudorandom `shuffle_key`.

    Only the index entries are sorted; each record is then fetched by offset and verified.
    """
    root = HadoopPath(spark, input_dir).address()

    def read_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(root)
        for shard in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            with fs.open_input_stream(f"{path}/{shard['shard'][0]}.idx") as stream:
                index = np.frombuffer(stream.read(), INDEX_ENTRY_DTYPE)
            entries = shard.select(["shard_no", "shard", "id_bytes"]).take(
                [0] * len(index)
            )
            for name in ("offset", "size"):
                entries = entries.append_column(name, pa.array(index[name], pa.int64()))
            yield entries

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        records = map(_fetch_record, repeat(_resolve_filesystem(root)), entries)
        return _to_record_batches(records, "shuffle_key", packed)

    return (
        _repartition_shards(_read_manifest(spark, root))
        .mapInArrow(read_index_entries, _INDEX_ENTRIES_SCHEMA)
        .withColumn("shuffle_key", F.xxhash64(F.lit(seed), "shard_no", "offset"))
        .orderBy("shuffle_key")
        .mapInArrow(fetch_records, _record_schema("shuffle_key", packed))
    )


def frame_record(payload: bytes) -> bytes:
    """Frame a payload with a length prefix and masked checksums of the length and the payload."""
    length = struct.pack("<Q", len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def read_payloads(stream: pa.NativeFile) -> Iterator[bytes]:
    """Yield the payload of each frame in a stream after verifying its checksums."""
    while header := stream.read(_LENGTH_BYTES + _CHECK_BYTES):
        length = header[:_LENGTH_BYTES]
        if header[_LENGTH_BYTES:] != _masked_checksum(length):
            raise CorruptRecordError(
                "a record's length is cut off or fails its checksum"
            )
        payload = stream.read(*struct.unpack("<Q", length))
        if stream.read(_CHECK_BYTES) != _masked_checksum(payload):
            raise CorruptRecordError("a record is cut off or fails its checksum")
        yield payload


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


class _CachingEncoder:
    """Encodes texts with the tokenizers library, caching the ids of each distinct pre-token."""

    def __init__(self, tokenizer: Tokenizer, pre_tokenizer: PreTokenizer):
        self.tokenizer = tokenizer
        self.pre_tokenizer = pre_tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        if len(self.ids.values) > _MAX_CACHED_IDS:
            self._forget()
        pretokens = self.pre_tokenizer.split(texts)
        cache_idx = (
            pc.index_in(pretokens.distinct, self.words).fill_null(-1).to_numpy().copy()
        )
        is_miss = cache_idx < 0
        cache_idx[is_miss] = len(self.words) + np.arange(is_miss.sum())
        self._learn(pretokens.distinct.filter(is_miss))
        return Ragged(cache_idx[pretokens.values], pretokens.offsets).substitute(
            self.ids
        )

    def _learn(self, words: pa.Array) -> None:
        tokenize = self.tokenizer.model.tokenize
        ids = array("i")
        end_offsets = array("q")
        for word in words.cast(pa.large_binary()).to_numpy(zero_copy_only=False):
            ids.extend([token.id for token in tokenize(bytes_to_token(word))])
            end_offsets.append(len(ids))
        self.words = pa.concat_arrays([self.words, words])
        offsets = np.append(
            self.ids.offsets, np.asarray(end_offsets) + len(self.ids.values)
        )
        self.ids = Ragged(np.append(self.ids.values, ids), offsets)

    def _forget(self) -> None:
        """Reset the cache to just the special tokens, which must bypass the BPE model."""
        self.words = self.pre_tokenizer.specials
        ids = np.fromiter(
            map(self.tokenizer.token_to_id, self.words.to_pylist()), np.int32
        )
        self.ids = Ragged(ids, np.arange(len(ids) + 1))


def _encode_payloads(
    batches: Iterable[pa.RecordBatch],
    encoder: _CachingEncoder,
    eos_id: int,
    id_bytes: int,
) -> Iterator[bytes]:
    eos_bytes = eos_id.to_bytes(id_bytes, "little")
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_bounded_slices(batch["text"], TOKENIZER_SLICE_SIZE):
            encoded = encoder.encode(texts)
            for ids in np.split(
                encoded.values.astype(f"<u{id_bytes}"), encoded.offsets[1:-1]
            ):
                yield b"".join([struct.pack("<q", next(doc_ids)), ids, eos_bytes])


def _write_shard(
    root: str, shard: str, payloads: Iterable[bytes], shard_bytes: int
) -> list[int]:
    """Write payloads until the shard is full, then write its index. Return the payload sizes."""
    fs, path = _resolve_filesystem(root)
    fs.create_dir(path)
    index, payload_sizes, offset = [], [], 0
    with fs.open_output_stream(
        f"{path}/{shard}.rec", buffer_size=_BUFFER_SIZE
    ) as stream:
        for payload in payloads:
            frame_size = stream.write(frame_record(payload))
            index.append((*struct.unpack_from("<q", payload), offset, frame_size))
            payload_sizes.append(len(payload))
            if (offset := offset + frame_size) >= shard_bytes:
                break
    with fs.open_output_stream(f"{path}/{shard}.idx") as stream:
        stream.write(np.array(index, INDEX_ENTRY_DTYPE).tobytes())
    return payload_sizes


def _scan_shard(root: str, shard: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    fs, path = _resolve_filesystem(root)
    token_offset = shard["running_total"] - shard["tokens"]
    with fs.open_input_stream(
        f"{path}/{shard['shard']}.rec", None, _BUFFER_SIZE
    ) as stream:
        for payload in read_payloads(stream):
            doc_id, ids = _parse_payload(payload, shard["id_bytes"])
            yield doc_id, token_offset, ids
            token_offset += len(ids)
    if token_offset != shard["running_total"]:
        raise CorruptRecordError(
            f"shard {shard['shard']} lacks tokens that the manifest lists"
        )


def _fetch_record(
    store: tuple[FileSystem, str], entry: dict
) -> tuple[int, int, np.ndarray]:
    fs, path = store
    with fs.open_input_file(f"{path}/{entry['shard']}.rec") as file:
        frame = file.read_at(entry["size"], entry["offset"])
    if len(frame) != entry["size"]:
        raise CorruptRecordError(
            f"shard {entry['shard']} is shorter than its index says"
        )
    doc_id, ids = _parse_payload(
        next(read_payloads(pa.BufferReader(frame))), entry["id_bytes"]
    )
    return doc_id, entry["shuffle_key"], ids


def _parse_payload(payload: bytes, id_bytes: int) -> tuple[int, np.ndarray]:
    ids = np.frombuffer(payload, f"<u{id_bytes}", offset=_DOC_ID_BYTES)
    return *struct.unpack_from("<q", payload), ids


def _to_record_batches(
    records: Iterator[tuple], position_col: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Group (doc_id, position, ids) records into Arrow batches with a bounded token count."""
    for first in records:
        buffer, n_tokens = [first], len(first[2])
        while n_tokens < SLICE_SIZE and (record := next(records, None)):
            buffer.append(record)
            n_tokens += len(record[2])
        doc_ids, positions, ids = zip(*buffer)
        if packed:
            ids = pa.array([row.astype("<u4").tobytes() for row in ids], pa.binary())
        else:
            ids = pa.array([row.astype(np.int32) for row in ids], pa.list_(pa.int32()))
        yield pa.record_batch({"doc_id": doc_ids, position_col: positions, "ids": ids})


def _record_schema(position_col: str, packed: bool) -> str:
    return (
        f"doc_id long, {position_col} long, ids {'binary' if packed else 'array<int>'}"
    )


def _read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{root}/manifest")


def _repartition_shards(shards: DataFrame) -> DataFrame:
    """Distribute shards across tasks. Manifest rows are so small that Spark would use only one."""
    num_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartitionByRange(num_partitions, "shard_no")


def _resolve_filesystem(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(root.replace("s3a://", "s3://", 1), safe=":/@"))
