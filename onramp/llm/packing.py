"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are tokenised once and cut into pieces of at most one sequence.  Only the
histogram of piece lengths (one row per length) goes to the driver.  There,
shortest-pack-first packing places the lengths, longest first, each into the packs
that are shortest so far, and counts how often each pattern of lengths occurs.
Pieces then find their place by rank: the n-th piece of a length takes the n-th slot
for that length among all patterns.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onramp.llm.text_arrays import text_slices
from onramp.llm.word_tokens import word_tokens
from onramp.llm.working import stored

_PIECE = ("doc_id long, start long, length int, ids_crc32 long, doc_tokens long, ids binary, "
          "part int, place long")


def _pieces(tokenizer: str, size: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, places, words = TaskContext.get().partitionId(), Counter(), word_tokens(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, docs = [], batch.column(0).to_pylist()
            for text in text_slices(batch.column(1)):
                ids, bounds = words.encode(text)
                ids = ids.astype("<u4")
                for row, first, last in zip(range(text.first, text.last), bounds[:-1].tolist(), bounds[1:].tolist(),
                                            strict=True):
                    document = ids[first:last].tobytes() + end
                    for at in range(0, len(document), 4 * size):
                        piece = document[at:at + 4 * size]
                        length = len(piece) // 4
                        rows.append((docs[row], at // 4, length, zlib.crc32(piece), len(document) // 4,
                                     piece if with_ids else None, part, places[length]))
                        places[length] += 1
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 8, types, strict=True)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "part", "place"])
    return run


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how often each is packed, from the number of pieces per length."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by length so far
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            shortest = min(packs, default=size)
            if shortest + length > size:
                each = min(size // length, left)
                packs.setdefault(each * length, []).append(((length,) * each, left // each))
                left %= each
                continue
            pattern, count = packs[shortest].pop()
            if not packs[shortest]:
                del packs[shortest]
            filled = min(count, left)
            each = max(1, min((size - shortest) // length, left // count))
            packs.setdefault(shortest + each * length, []).append((pattern + (length,) * each, filled))
            if count > filled:
                packs.setdefault(shortest, []).append((pattern, count - filled))
            left -= each * filled
    return [entry for full in sorted(packs, reverse=True) for entry in packs[full]]


def _slots(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Sorted rows of length, first rank, first sequence and offset; ranks count up from each row."""
    used, rows, sequence = Counter(), [], 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of ``size`` tokens.

    ``tokenizer`` is the path of a tokenizer file whose tokens never span white
    space; executors read it too.  ``end_id`` follows each document.  Documents
    longer than a sequence are cut.  Returns one row per piece: ``doc_id``,
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of
    its ids as little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``,
    ``offset`` in that sequence, and ``ids`` (those integers; null unless
    ``with_ids``).  A null or empty text is one end token.  Rows that repeat a
    document are packed as often as they occur.
    """
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, size, end_id, with_ids), _PIECE))
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(packing_patterns(histogram, size))
    keys = slots[:, 0] << 40 | slots[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rank = rank.to_numpy(zero_copy_only=False)
        slot = np.searchsorted(keys, length.to_numpy(zero_copy_only=False).astype(np.int64) << 40 | rank, "right") - 1
        found = slots[slot]
        return pa.StructArray.from_arrays([pa.array(found[:, 2] + rank - found[:, 1]), pa.array(found[:, 3])],
                                          ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(before, ["length", "part"])
            .withColumn("slot", place("length", F.col("before") + F.col("place")))
            .select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
                    "slot.sequence_id", "slot.offset", "ids"))
