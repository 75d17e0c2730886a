"""A binary format for token ids in which any one document can be read with a single seek.

Every document is its own zstandard frame. Short frames compress poorly alone, so all of them
share a dictionary trained on serialized id arrays. A token folder contains:

- `dictionary`: the zstandard dictionary.
- `part-*.tokens`: `MAGIC`, the dictionary's SHA-256, then frames of little-endian ids, in
  ascending doc_id order within and across the parts.
- `index`: a Parquet table of doc_id, file, byte offset, length and token offset within the file.
- `manifest.json`: the dictionary's hash, the id dtype and each part's global token offset. It is
  written last, so a folder without it is incomplete.

Every task attempt writes a uniquely named file, and only files referenced by the committed index
are read. A lost executor can therefore leave an orphan file but cannot corrupt the folder.
"""

import hashlib
import json
import logging
import posixpath
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from tenantlens.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    slice_batches,
)
from tenantlens.llm.corpus import sanitized_text
from tenantlens.llm.vocabulary import encode_texts
from tenantlens.sinks.folders import Folder

MAGIC = b"TOKZ\x01"
SAMPLE_BYTES = 2048
COMPRESSION_LEVEL = 3

_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, length long, ids_before long, n_tokens long"
)

_log = logging.getLogger(__name__)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int = 0,
    samples: int = 2000,
    dictionary_bytes: int = 32 << 10,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the ids to a new `folder` in `doc_id` order.

    The dictionary is trained on at most `samples` chunks of `SAMPLE_BYTES`, sampled by hash from
    texts of any length. If the corpus is too small to train on, the dictionary is left empty and
    a warning is logged. Tasks write through Arrow's file systems, so a folder that only Hadoop
    can access is rejected.

    A null or empty text is encoded as just the end id, and long texts are not truncated. Every
    row is written: a null `doc_id` sorts first, and rows with the same `doc_id` are ordered by
    text. An empty input produces a valid folder with no documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.children():
        raise FileExistsError(f"{folder} is not empty.")
    location = _opened(target)
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))

    sample_ids = encode_texts(tokenizer, _sample_texts(texts, samples), {})
    dictionary = _train_dictionary(
        _serialize_token_ids(sample_ids, end_id, id_type), dictionary_bytes
    )
    digest = hashlib.sha256(dictionary)
    _write_file(location, "dictionary", dictionary)
    header = MAGIC + digest.digest()
    # Python workers reuse broadcast values across tasks, so the word cache persists too.
    tokenizer_broadcast = spark.sparkContext.broadcast((tokenizer, {}))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task = TaskContext.get()
        file_name = f"part-{task.partitionId():08d}-{task.taskAttemptId()}.tokens"
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        encoder, cache = tokenizer_broadcast.value
        filesystem, path = _resolve_path(location, file_name)
        with filesystem.open_output_stream(path) as file:
            file.write(header)
            tokens_written = 0
            for batch in slice_batches(chain([first_batch], batches)):
                arrays = _serialize_token_ids(
                    encode_texts(encoder, batch["text"], cache), end_id, id_type
                )
                frames = [compressor.compress(ids.tobytes()) for ids in arrays]
                byte_offsets = file.tell() + lengths_to_offsets(
                    [len(frame) for frame in frames]
                )
                token_offsets = tokens_written + lengths_to_offsets(
                    [len(ids) for ids in arrays]
                )
                file.write(b"".join(frames))
                tokens_written = token_offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": [file_name] * len(batch),
                        "offset": byte_offsets[:-1],
                        "length": np.diff(byte_offsets),
                        "ids_before": token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                    }
                )

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{location}/index"
    )

    parts = sorted(
        _read_index(spark, location).groupBy("file").sum("n_tokens").collect()
    )
    part_offsets = lengths_to_offsets([n_tokens for _, n_tokens in parts]).tolist()
    manifest = {
        "dictionary_sha256": digest.hexdigest(),
        "id_type": id_type,
        "n_tokens": part_offsets.pop(),
        "parts": {
            part.file: offset for part, offset in zip(parts, part_offsets, strict=True)
        },
    }
    _write_file(location, "manifest.json", json.dumps(manifest, indent=1).encode())


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all documents, or only those in `doc_ids`, as (doc_id, start, ids).

    `start` is the total token count of all preceding documents. Only the requested frames are
    read. A mismatched dictionary or a corrupt frame raises an error.
    """

    def build_id_column(arrays: list[np.ndarray]) -> dict:
        return {
            "ids": to_list_array(
                np.concatenate(arrays).astype(np.int32), [*map(len, arrays)]
            )
        }

    return _read_frames(spark, folder, doc_ids, build_id_column, "ids array<int>")


def audit_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every frame and return only (doc_id, start, n_tokens, ids_crc32).

    The checksum is computed over the ids as little-endian 32-bit integers, regardless of their
    stored dtype. The ids never leave the task that read them.
    """

    def build_audit_columns(arrays: list[np.ndarray]) -> dict:
        checksums = [zlib.crc32(ids.astype("<u4")) for ids in arrays]
        return {"n_tokens": [*map(len, arrays)], "ids_crc32": checksums}

    return _read_frames(
        spark, folder, None, build_audit_columns, "n_tokens long, ids_crc32 long"
    )


def _read_frames(
    spark: SparkSession,
    folder: str,
    doc_ids: Sequence[int] | None,
    build_columns: Callable[[list[np.ndarray]], dict],
    schema: str,
) -> DataFrame:
    location = Folder(spark, folder).full_path()
    manifest = json.loads(_read_file(location, "manifest.json"))
    dictionary = _read_file(location, "dictionary")
    digest = hashlib.sha256(dictionary)
    if digest.hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary of {folder} is not the one it was written with."
        )
    header = MAGIC + digest.digest()

    def read_chunk(file_name: str, entries: list[dict]) -> pa.RecordBatch:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        start = entries[0]["offset"]
        end = entries[-1]["offset"] + entries[-1]["length"]
        filesystem, path = _resolve_path(location, file_name)
        with filesystem.open_input_file(path) as file:
            if file.read(len(header)) != header:
                raise ValueError(f"{file_name} was not written with this dictionary.")
            chunk = memoryview(file.read_at(end - start, start))
        frames = [
            chunk[entry["offset"] - start :][: entry["length"]] for entry in entries
        ]
        arrays = [
            np.frombuffer(decompressor.decompress(f), manifest["id_type"])
            for f in frames
        ]
        return pa.record_batch(
            {
                "doc_id": pa.array([entry["doc_id"] for entry in entries], pa.int64()),
                "start": [
                    manifest["parts"][file_name] + entry["ids_before"]
                    for entry in entries
                ],
                **build_columns(arrays),
            }
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = sorted(batch.to_pylist(), key=itemgetter("file", "offset"))
            chunk_bytes = SLICE_BYTES if doc_ids is None else 1
            chunks = groupby(
                entries, lambda entry: (entry["file"], entry["offset"] // chunk_bytes)
            )
            for (file_name, _), chunk_entries in chunks:
                yield read_chunk(file_name, list(chunk_entries))

    index = _read_index(spark, location)
    filtered_index = (
        index if doc_ids is None else index.where(col("doc_id").isin(list(doc_ids)))
    )
    return filtered_index.mapInArrow(
        read_partition, f"doc_id long, start long, {schema}"
    )


def _opened(target: Folder) -> str:
    """Create the folder with Arrow, verify that Hadoop sees it too, and return its full path."""
    location = target.full_path()
    try:
        filesystem, path = _resolve_path(location, "")
        filesystem.create_dir(path)
    except (pa.ArrowException, OSError) as error:
        raise ValueError(f"Arrow cannot write to {location}: {error}") from error
    if not target.exists():
        raise ValueError(f"Arrow and Hadoop take {location} for different places.")
    return location


def _sample_texts(texts: DataFrame, count: int) -> pa.Array:
    """Sample up to `count` text chunks from the `count` documents with the lowest doc_id hashes."""
    doc_hash = xxhash64("doc_id")
    max_hash = (
        texts.select(doc_hash.alias("draw"))
        .orderBy("draw")
        .limit(count)
        .agg(F.max("draw"))
    )
    chunks_expr = f"""transform(sequence(1, length(content), {SAMPLE_BYTES}),
        start -> make_valid_utf8(string(substr(content, start, {SAMPLE_BYTES}))))"""
    sampled_chunks = (
        texts.where((doc_hash <= max_hash.first()[0]) & (col("text") != ""))
        .selectExpr("doc_id", "explode(array(binary(text))) AS content")
        .selectExpr("doc_id", f"posexplode({chunks_expr}) AS (place, text)")
        .orderBy(xxhash64("doc_id", "place"), "text")
        .limit(count)
    )
    return pa.array([row.text for row in sampled_chunks.collect()], pa.string())


def _serialize_token_ids(
    id_lists: pa.ListArray, end_id: int, id_type: str
) -> list[np.ndarray]:
    ids, lengths = flatten_lists(id_lists)
    terminated_ids = np.insert(
        ids.astype(id_type), lengths_to_offsets(lengths)[1:], end_id
    )
    return np.split(terminated_ids, lengths_to_offsets(lengths + 1)[1:])[:-1]


def _train_dictionary(sample_ids: list[np.ndarray], size: int) -> bytes:
    samples = [ids.tobytes() for ids in sample_ids]
    try:
        return zstandard.train_dictionary(
            size, samples, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError as error:
        _log.warning(
            "Writing without a dictionary: %d samples gave none (%s).",
            len(samples),
            error,
        )
        return b""


def _read_index(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{location}/index")


def _resolve_path(location: str, file_name: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path of a file under a fully qualified Hadoop path."""
    scheme, _, path = f"{location}/{file_name}".partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _write_file(location: str, file_name: str, content: bytes) -> None:
    filesystem, path = _resolve_path(location, file_name)
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(path) as file:
        file.write(content)


def _read_file(location: str, file_name: str) -> bytes:
    filesystem, path = _resolve_path(location, file_name)
    with filesystem.open_input_file(path) as file:
        return file.read()
