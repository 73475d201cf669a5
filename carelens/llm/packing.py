"""Packing documents into training sequences of a fixed token length.

Texts become token pieces; pieces shorter than a sequence are packed by vector
best-fit: a sequence has room for tokens, for documents and for attention cost, and
a piece goes where the weighted norm of the room left over is smallest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.tables import read_table, stored
from carelens.llm.text_tokens import text_encoder, tokenizer_file

SEQUENCE_TOKENS = 4096
END_ID = 1
BLOCK_PIECES = 20_000


@dataclass(frozen=True)
class Room:
    """What one sequence holds, and how much each kind of room counts.

    Attention cost is the sum of squared piece lengths, as tokens attend only
    within their own document. The defaults for documents and cost never bind, so
    token room decides and the other two break ties.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS ** 2
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)


def token_pieces(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids (little-endian uint32).

    A document's ids are those of its whole text and ``end_id``; null and empty
    texts have the end id alone. Only documents longer than a sequence are cut.
    """
    end = np.array([end_id], np.uint32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.concatenate([ids, end])
                rows.extend((doc, i, s, min(sequence_tokens, len(ids) - s), ids[s:s + sequence_tokens].tobytes())
                            for i, s in enumerate(range(0, len(ids), sequence_tokens)))
            doc, piece, start, length, ids = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, room: Room, texts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first.

    ``texts`` has a number for each piece, the same for copies of one text: they go to different sequences.
    """
    size = np.array([room.tokens, room.documents, room.attention], float)
    weight = np.array(room.weights) / size
    left = np.empty((len(lengths), 3))
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_ = np.empty(0, np.int64)  # sequences that can still take the shortest piece
    shortest = lengths.min(initial=room.tokens)
    used = 0
    holding: dict[int, list[int]] = {}  # the sequences that have a copy of a text
    copied = set()
    if texts is not None:
        values, counts = np.unique(texts, return_counts=True)
        copied = set(values[counts > 1].tolist())
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, lengths[i] ** 2], float)
        over = left[open_] - need
        free = (over >= 0).all(axis=1)
        text = int(texts[i]) if copied else None
        if text in holding:
            free &= ~np.isin(open_, holding[text])
        fits = np.flatnonzero(free)
        if len(fits):
            at = fits[np.argmin((np.square(over[fits] * weight)).sum(axis=1))]
            bin_ = open_[at]
        else:
            at, bin_ = len(open_), used
            left[bin_], used = size, used + 1
            open_ = np.append(open_, bin_)
        if text in copied:
            holding.setdefault(text, []).append(bin_)
        number[i], offset[i] = bin_, room.tokens - left[bin_, 0]
        left[bin_] -= need
        if (left[bin_] < [shortest, 1, shortest ** 2]).any():
            open_ = np.delete(open_, at)
    return number, offset


def pack(pieces: DataFrame, room: Room = Room(), block_pieces: int = BLOCK_PIECES, neighbours: bool = False) -> DataFrame:
    """``pieces`` (any columns, with a ``length`` in tokens) plus sequence_id and offset.

    Every piece gets a place: sequences are filled from offset 0 without gaps and
    hold no more than ``room``. Full pieces are sequences of their own. The others
    are dealt at random over blocks of about ``block_pieces``, each packed by one
    task; a block leaves one sequence partly filled, so the loss stays far below a
    thousandth. With ``neighbours`` a block takes pieces that follow each other in the table
    instead, so that sequences keep its order roughly; each part of the table then ends in
    a block of its own. Pieces with the same ``doc_id`` and ``ids_crc32``, where there are
    such columns, are copies and go to different sequences. An empty table gives an empty
    result. ``pieces`` must give the same rows when read twice, as stored tables do.
    """
    alike = [c for c in ("doc_id", "ids_crc32") if c in pieces.columns]
    if room.attention < room.tokens ** 2 and not pieces.where(F.col("length") ** 2 > room.attention).isEmpty():
        raise ValueError("a piece alone costs more attention than a sequence allows")
    rows = pieces.withColumn("_row", F.monotonically_increasing_id())
    full = rows.where(F.col("length") >= room.tokens)
    rest = rows.where(F.col("length") < room.tokens)
    blocks = -(-rest.count() // block_pieces)

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by("_row")
        number, offset = best_fit(table.column("length").to_numpy(), room, table.column("_text").to_numpy())
        block = table.column("_block").to_numpy()
        return (table.drop_columns(["_row", "_text", "_block"]).append_column("sequence_id", pa.array((block << 32) + number))
                .append_column("offset", pa.array(offset)))

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # Row numbers hold the part of the table above bit 33.
    block = (F.expr(f"shiftleft(shiftright(_row, 33), 12) + (_row & 8589934591) div {block_pieces}") if neighbours
             else F.pmod(F.xxhash64("_row"), F.lit(max(1, blocks))))
    packed = (rest.withColumn("_text", F.xxhash64(*alike) if alike else F.col("_row")).withColumn("_block", block)
              .groupBy("_block").applyInArrow(place, f"{kind}, sequence_id long, offset long"))
    alone = full.select(*pieces.columns, (-F.col("_row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(alone)


def packed_documents(docs: DataFrame, tokenizer: str, room: Room = Room(), neighbours: bool = False) -> DataFrame:
    """The pieces of ``docs`` with their places: doc_id, piece, start, length,
    ids_crc32 (of the piece's ids), sequence_id, offset.

    The table is the plan from which a loader builds sequences out of the
    documents' token ids; ``token_pieces`` gives the ids themselves.
    """
    pieces = token_pieces(docs, tokenizer, room.tokens)
    return pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"), room,
                neighbours=neighbours)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
