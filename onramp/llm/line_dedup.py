"""Drop lines that many documents share, keeping each once.

Every line becomes a 128-bit hash with its document and positions.  The hashes are
range-partitioned and sorted by hash, then document (latest first), so one pass
over a partition meets the keeper of each line first and knows the rest as repeats.
The range bounds include the document, so a very frequent line is spread over
several partitions; rows that such a bound leaves undecided (a partition's first
line, and its last if too few documents were seen) are settled afterwards.  What
comes back is a compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.llm.working import document_key, keyed_rows, stored, text_version

SPACE = b" \t\n\x0b\x0c\r"
_KEPT = "n_lines long, n_dropped long, kept string"
_LINES = "line binary, doc long, version long, places array<int>"
_SEEN = f"{_LINES}, documents int"


def _key(line: bytes, least: int) -> bytes | None:
    """Hash of a line without outer white space and with A-Z lower-cased; None if it is short."""
    line = line.strip(SPACE).lower()
    if len(line) < least or (not line.isascii() and len(line.decode()) < least):
        return None
    return xxhash.xxh3_128_digest(line)


def _line_keys(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows, places = [], [], []
            for row, text in enumerate(batch.column(2)):
                seen: dict[bytes, list[int]] = {}
                for place, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                    if key := _key(line, least):
                        seen.setdefault(key, []).append(place)
                keys += seen
                places += seen.values()
                rows += [row] * len(seen)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), batch.column(0).take(rows), batch.column(1).take(rows),
                 pa.array(places, pa.list_(pa.int32()))], ["line", "doc", "version", "places"])
    return run


def _repeats(rows: Iterator[tuple], least: int) -> Iterator[tuple]:
    """Repeats of lines that at least ``least`` documents hold, from one sorted partition.

    Rows are a line, its document (key and version of the text) and its places there.
    Decided rows have 0 ``documents``.  Others carry the number of documents they
    stand for, to be added up with those of the neighbouring partitions.
    """
    first = True
    undecided: list[tuple] = []
    for line, run in groupby(rows, key=lambda r: r[0]):
        undecided, keeper, previous, found = [], None, None, 0
        for _, doc, places in run:
            if doc == previous:  # the same document again, with the same lines
                continue
            found, previous = found + 1, doc
            if first:
                yield line, doc, places, 1
                continue
            keeper = doc if keeper is None else keeper
            if found < least:
                undecided.append((line, doc, places, 1))
                continue
            yield from ((line, d, p, 0) for _, d, p, _ in undecided if d != keeper)
            undecided = []
            yield line, doc, places, 0
        if not first and found >= least:
            undecided = [(line, keeper, [], found)]
        first = False
    yield from undecided


def _pass_over(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((line, (doc, version), places) for batch in batches
                for line, doc, version, places in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple] = []

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            types = (pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32())
            columns = list(zip(*((line, *doc, places, n) for line, doc, places, n in found), strict=True)) or [()] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                              ["line", "doc", "version", "places", "documents"])
        for row in _repeats(rows, least):
            found.append(row)
            if len(found) == 10_000:
                yield batch_of(found)
                found = []
        yield batch_of(found)
    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for places in batch.column(2):
            dropped = places.values.flatten().to_numpy()
            keep = np.ones(int(dropped.max()) // 8 * 8 + 8, bool)
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(maps, pa.binary())], ["doc", "version", "keep"])


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Bitmaps of the lines to keep, for documents (``doc_id``, ``text``) that lose any.

    A line repeats if its text, without outer ASCII white space and with A-Z
    lower-cased, has at least ``min_chars`` characters and stands in at least
    ``min_documents`` documents.  It stays, as often as it stands there, in the
    document with the largest key.  Different texts under one id are different
    documents; repeated rows are one.  Returns ``doc`` (the document's key),
    ``version`` (a hash of its text) and ``keep`` (zlib-compressed packed bits, most significant first; lines after
    the last bit are kept).  Null and empty texts have no such line.
    """
    lines = stored(docs.select(document_key().alias("doc"), text_version().alias("version"), "text")
                   .mapInArrow(_line_keys(min_chars), _LINES))
    order = "line", F.desc("doc"), F.desc("version")
    seen = stored(lines.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(_pass_over(min_documents), _SEEN))
    undecided = seen.where("documents > 0 or size(places) = 0")
    # At most two lines of each partition are undecided, so this table is small however large the input.
    frequent = (undecided.groupBy("line").agg(F.sum("documents").alias("found"), F.max(F.struct("doc", "version")).alias("keeper"))
                .where(F.col("found") >= min_documents).select("line", "keeper"))
    late = seen.join(F.broadcast(frequent), "line").where("struct(doc, version) <> keeper and size(places) > 0")
    dropped = (seen.where("documents = 0").select("doc", "version", "places")
               .unionByName(late.select("doc", "version", "places")).groupBy("doc", "version").agg(F.collect_list("places").alias("places")))
    return dropped.mapInArrow(_bitmaps, "doc long, version long, keep binary")


def _keep_lines(text: pa.Array, keep: pa.Array) -> pa.Array:
    n_lines, n_dropped, kept = [], [], []
    for content, packed in zip(text, keep, strict=True):
        lines = (content.as_py() or "").split("\n")
        n_lines.append(len(lines))
        if packed.is_valid:
            bits = np.unpackbits(np.frombuffer(zlib.decompress(packed.as_py()), np.uint8)).tolist()
            lines = [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]
        n_dropped.append(n_lines[-1] - len(lines))
        kept.append("\n".join(lines))
    return pa.StructArray.from_arrays([pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                                       pa.array(kept, pa.string())], ["n_lines", "n_dropped", "kept"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Apply ``line_keep_bitmaps`` to ``docs``.

    Returns one row per row of ``docs``: ``row`` (the columns of ``docs`` as they
    were), ``n_lines`` (before dropping), ``n_dropped`` and ``kept`` (the
    remaining text; empty for a null text or if no line remains).
    """
    keep = line_keep_bitmaps(docs, min_chars, min_documents)
    # The bitmaps grow with the corpus, so the join is a merge at every size, never a broadcast.
    return (keyed_rows(docs).withColumn("version", F.xxhash64("row.text")).join(keep.hint("merge"), ["doc", "version"], "left")
            .withColumn("lines", F.arrow_udf(_keep_lines, _KEPT)("row.text", "keep"))
            .select("row", "lines.*"))
