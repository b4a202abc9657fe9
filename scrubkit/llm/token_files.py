"""Token files from which single documents can be read.

Each document is a zstandard frame of its own with a content checksum.  Behind
the frames follow two skippable frames: one with the document ids and the width
of a token id, and the seek table of the public zstandard seekable format
(compressed size, size and checksum per frame).  Any zstandard tool can unpack
a file; ``read_tokens`` fetches only the frames of the documents asked for.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubkit.llm.staging import documents, scratch_folder, stage
from scrubkit.llm.tokens import Encoder, tokenizer_file
from scrubkit.llm.word_arrays import slices

# Constants of the zstandard format: skippable frames, and the end of a seek table.
IDS_FRAME, SEEK_FRAME, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
BLOCK_BYTES = 8 << 20


def _storage(path: str) -> tuple[pa.fs.FileSystem, str]:
    from pyarrow import fs

    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class TokenFile:
    """Appends documents to an open file; ``close`` adds ids and seek table."""

    def __init__(self, out: BinaryIO, dtype: np.dtype) -> None:
        self.out, self.dtype, self.ids, self.entries = out, dtype, [], []
        self.pack = zstandard.ZstdCompressor(level=3, write_checksum=True).compress

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        frame = self.pack(tokens)
        self.out.write(frame)
        self.ids.append(doc_id)
        self.entries.append((len(frame), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))

    def close(self) -> None:
        known = np.array([x is not None for x in self.ids], dtype=np.uint8).tobytes()
        ids = bytes([self.dtype.itemsize]) + known + np.array([x or 0 for x in self.ids], dtype="<i8").tobytes()
        table = np.array(self.entries, dtype=ENTRY).tobytes() + struct.pack("<IBI", len(self.ids), HAS_CHECKSUMS, SEEK_END)
        for magic, body in ((IDS_FRAME, ids), (SEEK_FRAME, table)):
            self.out.write(struct.pack("<II", magic, len(body)) + body)


@dataclass
class Index:
    """What the end of a token file says about its documents."""

    ids: list[int | None]
    entries: np.ndarray
    starts: np.ndarray
    dtype: np.dtype


def read_index(file: BinaryIO, size: int) -> Index:
    file.seek(size - 9)
    n, _, end = struct.unpack("<IBI", file.read(9))
    if end != SEEK_END:
        raise ValueError("not a token file: it has no seek table")
    table, ids = n * ENTRY.itemsize, 1 + 9 * n
    file.seek(size - 9 - table - 8 - ids)
    body = file.read(ids + 8 + table)
    known, values = np.frombuffer(body, np.uint8, n, 1), np.frombuffer(body, "<i8", n, 1 + n)
    entries = np.frombuffer(body, ENTRY, n, ids + 8)
    starts = np.concatenate([[0], np.cumsum(entries["packed"], dtype=np.int64)])
    return Index([v if k else None for k, v in zip(known, values.tolist())], entries, starts, np.dtype(f"<u{body[0]}"))


def unpack(frame: bytes, entry: np.void, dtype: np.dtype) -> np.ndarray:
    """Token ids of one frame, checked against the seek table."""
    data = zstandard.ZstdDecompressor().decompress(frame, max_output_size=max(1, int(entry["size"])))
    if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != entry["checksum"]:
        raise ValueError("a frame does not match its checksum")
    return np.frombuffer(data, dtype)


def read_tokens(path: str, doc_ids: set[int]) -> dict[int, np.ndarray]:
    """Token ids of the documents in ``doc_ids`` that the file at ``path`` holds; only their frames are read."""
    fs, at = _storage(path)
    with fs.open_input_file(at) as file:
        index, found = read_index(file, file.size()), {}
        for i, doc_id in enumerate(index.ids):
            if doc_id in doc_ids:
                file.seek(int(index.starts[i]))
                found[doc_id] = unpack(file.read(int(index.entries[i]["packed"])), index.entries[i], index.dtype)
    return found


def write_token_files(df: DataFrame, folder: str, order: list[Column], tokenizer: str, end_id: int = 0,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write files in ``order``; returns ``part, path, documents, tokens`` per file.

    A null text holds only the end id.  A repeated task writes a file of its
    own, and the returned table names only files of tasks that succeeded.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get(), Encoder.of(tokenizer)
        path = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}.tokens.zst"
        end, tokens, first = np.array([end_id], encoder.dtype).tobytes(), 0, next(batches, None)
        if first is None:
            return
        fs, at = _storage(path)
        fs.create_dir(at.rpartition("/")[0])
        with fs.open_output_stream(at, compression=None) as out:
            file = TokenFile(out, encoder.dtype)
            while first is not None:
                for i, j in slices(first.column(1)):
                    part = first.slice(i, j - i)
                    for key, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                        tokens += len(ids) // encoder.dtype.itemsize + 1
                        file.add(key, ids + end)
                first = next(batches, None)
            file.close()
        yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "path": path, "documents": len(file.ids), "tokens": tokens}])

    keys = [f"_order_{i}" for i in range(len(order))]
    rows = df.select(F.col(doc_id), F.col(text), *[c.alias(k) for c, k in zip(order, keys)])
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(doc_id, text)
    return stage(rows.mapInArrow(write, "part long, path string, documents long, tokens long"), "token-files")


def read_token_files(files: DataFrame, describe: Callable[[np.ndarray], int]) -> DataFrame:
    """``doc_id, start, n_tokens, digest`` of every document in ``files``, where ``start`` counts the ids before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            fs, at = _storage(row["path"])
            with fs.open_input_file(at) as file:
                index, start, i = read_index(file, file.size()), row["start"], 0
                while i < len(index.ids):
                    j = max(i + 1, int(np.searchsorted(index.starts, index.starts[i] + BLOCK_BYTES, "right")) - 1)
                    file.seek(int(index.starts[i]))
                    block, at_doc, out = memoryview(file.read(int(index.starts[j] - index.starts[i]))), index.starts[i:j + 1] - index.starts[i], []
                    for k in range(i, j):
                        ids = unpack(block[at_doc[k - i]:at_doc[k - i + 1]], index.entries[k], index.dtype)
                        out.append((index.ids[k], start, len(ids), describe(ids)))
                        start += len(ids)
                    i = j
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["doc_id", "start", "n_tokens", "digest"])

    return (offsets.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, digest long"))


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of token ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def _round_trip(docs: DataFrame, order: list[Column]) -> DataFrame:
    files = write_token_files(docs, scratch_folder(docs.sparkSession, "tokens"), order, tokenizer_file())
    return read_token_files(files, ids_crc32).withColumnRenamed("digest", "ids_crc32")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in ascending id order and describe each from what the files hold."""
    return _round_trip(documents(spark, folder), [F.col("doc_id"), F.xxhash64("text")])


def tokenize_in_file_order(docs: DataFrame) -> DataFrame:
    """As ``tokenize_documents``, for a table that was written in the order in which it is to be trained on.

    Spark numbers the files that it writes; beyond 100,000 of them, names no longer sort by number.
    """
    name = F.col("_metadata.file_name")
    return _round_trip(docs, [F.regexp_extract(name, r"part-([0-9]+)", 1).try_cast("long"), name, F.col("_metadata.row_index")])
