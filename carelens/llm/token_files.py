"""Token ids in compact binary files.

A file holds a run of documents in ascending doc_id order. Ids are replaced by
their rank by frequency in the file, so that most take one byte. Ranks are written
in one to four bytes; how many is kept apart, two bits a rank, in control bytes.
Readers turn control bytes into byte positions by table lookup.

Layout (little-endian): the header, ids by falling frequency (uint32), doc_ids
(int64), one byte per document that is 1 where its doc_id is null, document lengths
(int64), control bytes, data bytes.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.storage import open_input, write_file
from carelens.llm.tables import read_table, spread, stored
from carelens.llm.text_tokens import text_encoder, tokenizer_file
from carelens.session import job_dir

HEADER = struct.Struct("<4sIQQQ")  # magic, distinct ids, documents, ids, data bytes
MAGIC = b"TIDS"
FILE_IDS = 4 << 20
END_ID = 2

# Ids below this are ranked with a table of all ids, others by sorting.
TABLE_IDS = 1 << 22

# For each control byte, which of 4 x 4 bytes are present.
PRESENT = np.array([[byte <= (control >> 2 * i & 3) for i in range(4) for byte in range(4)] for control in range(256)])


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids as (ids by falling frequency, control bytes, data bytes)."""
    if ids.max(initial=0) < TABLE_IDS:
        counts, places = np.bincount(ids), ids
        values = np.arange(len(counts), dtype="<u4")
    else:
        values, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.empty(len(counts), "<u4")
    rank[order] = np.arange(len(order))
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[:len(ids)] = rank[places]
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (more.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return values[order].astype("<u4"), control, ranks.view(np.uint8).reshape(-1, 16)[PRESENT[control]]


def unpack_ids(by_rank: np.ndarray, control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ids that ``pack_ids`` was given."""
    ranks = np.zeros((len(control), 16), np.uint8)
    ranks[PRESENT[control]] = data
    return by_rank[ranks.view("<u4").ravel()[:count]]


def encode_file(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    by_rank, control, data = pack_ids(ids)
    return b"".join([HEADER.pack(MAGIC, len(by_rank), len(doc_ids), len(ids), len(data)), by_rank.tobytes(),
                     np.array([d or 0 for d in doc_ids], "<i8").tobytes(), bytes(d is None for d in doc_ids),
                     np.array(lengths, "<i8").tobytes(), control.tobytes(), data.tobytes()])


def decode_file(blob: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """(doc_ids, document lengths, ids) of a file's bytes."""
    magic, n_values, n_docs, n_ids, n_data = HEADER.unpack_from(blob)
    if magic != MAGIC:
        raise ValueError("not a token id file")
    at = HEADER.size

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(blob, kind, count, at)
        at += part.nbytes
        return part

    by_rank, docs, missing, lengths = take("<u4", n_values), take("<i8", n_docs), take("u1", n_docs), take("<i8", n_docs)
    ids = unpack_ids(by_rank, take("u1", -(-n_ids // 4)), take("u1", n_data), n_ids)
    return [None if m else int(d) for d, m in zip(docs, missing)], lengths, ids


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID,
                      file_ids: int = FILE_IDS) -> DataFrame:
    """Write the ids of every text, ``end_id`` after each, in ascending doc_id order.

    Returns the list of files: position (part, number), path, documents, ids. Only
    listed files count: a task that ran twice leaves a second file that no list
    names. Null texts are empty, null doc_ids come first, rows with equal doc_id are
    ordered by the hash of their text.
    """
    end = np.array([end_id], np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, total = [], [], [], 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/{part:06d}-{number:06d}-{uuid.uuid4().hex}.ids"
            write_file(path, encode_file(doc_ids, lengths, np.concatenate(ids)))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "path": path, "documents": len(doc_ids), "ids": total}])

        for batch in batches:
            for doc, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                doc_ids.append(doc)
                lengths.append(len(found) + 1)
                ids += [found, end]
                total += len(found) + 1
                if total >= file_ids:
                    yield flush()
                    doc_ids, lengths, ids, total, number = [], [], [], 0, number + 1
        if doc_ids:
            yield flush()

    order = ["doc_id", "_tie"]
    ordered = (docs.select("doc_id", "text", F.xxhash64("text").alias("_tie"))
               .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))
    return stored(ordered.mapInArrow(write, "part long, number long, path string, documents long, ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start (ids of all documents
    before it), n_tokens, ids (little-endian uint32)."""
    # One row per file of millions of ids: the running sum over them is small.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                with open_input(path) as file:
                    doc_ids, lengths, ids = decode_file(file.read())
                ends = np.cumsum(lengths)
                offsets = pa.py_buffer(np.concatenate([[0], ends]).astype("<i4") * 4)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(ends - lengths + start), pa.array(lengths),
                     pa.Array.from_buffers(pa.binary(), len(doc_ids), [None, offsets, pa.py_buffer(ids)])],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return spread(placed).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to files and describe each document as read back."""
    folder = job_dir(spark, "llm/ids")
    files = write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
