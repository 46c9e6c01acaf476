"""Removal of long byte strings that occur more than once in a corpus.

A suffix array puts all positions of a text in the order of what follows them.
The longest match that starts earlier in the text (the longest previous factor)
is then with the nearest entry before or after that has a smaller position.  With
``keep="first"`` the positions go whose longest previous factor reaches ``length``;
with ``keep="none"`` also the earlier ones that they match.

One array over a whole corpus would not fit anywhere, and only runs of equal
prefixes matter, so the array is built in parts:

1. Every string of ``length`` bytes has an anchor: the least hash among its
   64-byte windows.  Equal strings have equal anchors.  Neighbouring strings
   with one anchor form a segment; only its hashes leave the scan (one row for
   some 70 bytes of text).
2. Anchors that occur once cannot hold a repeated string.  Where all segments of
   an anchor are equal, all their strings repeat.
3. The rest are the edges of repeated passages.  Their bytes (one copy of equal
   segments) are grouped by anchor, and each group gets its part of the suffix
   array.  An anchor with very many occurrences is not gathered in one task:
   its strings are compared by hash in a grouped aggregate instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.llm.text_arrays import TextSlice, mix, range_hash, running_hash, text_slices, window_hash
from onramp.llm.working import document_key, stored, text_version

ANCHOR_BYTES = 64
GATHERED_OCCURRENCES = 5_000
_SEGMENT = "anchor long, content long, doc long, version long, start int, strings int"
_EDGE = "anchor long, doc long, version long, start int, bytes binary, string_hash long"
_MATCH = "doc long, version long, start int, strings int"


def _segments(part: TextSlice, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, document row, start in the document and string count of each segment."""
    if len(part.data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    total = running_hash(part.data)
    windows = window_hash(total, min(ANCHOR_BYTES, length)) * np.uint64(0xC4CEB9FE1A85EC53)
    reach = length - min(ANCHOR_BYTES, length) + 1
    least, span = windows, 1
    while span * 2 <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if reach > span:
        least = np.minimum(least[:span - reach], least[reach - span:])
    inside = np.ones(len(least), bool)
    for end in part.bounds[1:-1]:
        inside[max(0, end - length + 1):end] = False
    # A string that begins with its anchor window ends the segment, so a segment has one anchor window.
    cut = np.ones(len(least) + 1, bool)
    cut[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (windows[:len(least) - 1] == least[:-1])
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    rows = np.searchsorted(part.bounds, starts, "right") - 1
    return (least[starts], range_hash(total, starts, ends - 1 + length), rows, starts - part.bounds[rows],
            ends - starts)


def _scan(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                anchor, content, rows, starts, strings = _segments(part, length)
                rows = pa.array(part.first + rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                     batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts.astype(np.int32)),
                     pa.array(strings.astype(np.int32))], ["anchor", "content", "doc", "version", "start", "strings"])
    return run


def _edge_bytes(length: int):
    """The bytes of each edge segment; for very frequent anchors a hash per string."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"anchor": [], "doc": [], "version": [], "start": [], "bytes": [], "string_hash": []}
            for key, version, text, edges in zip(*batch.columns, strict=True):
                if not edges.is_valid or not len(edges):
                    continue
                data = text.as_py().encode()
                for edge in edges.as_py():
                    start, strings = edge["start"], edge["strings"]
                    piece = data[start:start + strings - 1 + length]
                    if edge["frequent"]:
                        hashes = mix(window_hash(running_hash(np.frombuffer(piece, np.uint8)), length))
                        found = [(start + i, None, h) for i, h in enumerate(hashes.view(np.int64).tolist())]
                    else:
                        found = [(start, piece, None)]
                    for at, content, string_hash in found:
                        rows["anchor"].append(edge["anchor"])
                        rows["doc"].append(key.as_py())
                        rows["version"].append(version.as_py())
                        rows["start"].append(at)
                        rows["bytes"].append(content)
                        rows["string_hash"].append(string_hash)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["anchor"], pa.int64()), pa.array(rows["doc"], pa.int64()), pa.array(rows["version"], pa.int64()),
                 pa.array(rows["start"], pa.int32()), pa.array(rows["bytes"], pa.binary()),
                 pa.array(rows["string_hash"], pa.int64())], list(rows))
    return run


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the ``length`` bytes at each position in byte order, equal for equal bytes.

    Ranks of short prefixes give those of prefixes up to twice as long, as in the
    construction of a suffix array by doubling.
    """
    n, span = len(data), min(8, length)
    ranks = np.zeros(n - span + 1, np.uint64)
    for k in range(span):
        ranks = (ranks << np.uint64(8)) | data[k:n - span + 1 + k]
    while True:
        ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
        if span == length:
            return ranks
        step = min(span, length - span)
        ranks, span = (ranks[:-step] << np.uint64(32)) | ranks[step:], span + step


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each one; -1 if there is none."""
    before = np.arange(len(values)) - 1
    waiting = np.arange(len(values))
    while True:
        waiting = waiting[before[waiting] >= 0]
        waiting = waiting[values[before[waiting]] >= values[waiting]]
        if not len(waiting):
            return before
        before[waiting] = before[before[waiting]]  # all between are at least as large


def suffix_matches(pieces: list[bytes], places: np.ndarray, length: int, keep: str) -> Iterator[tuple[int, int, int]]:
    """Positions with a match among ``pieces`` as (piece, place in it, consecutive positions).

    ``places`` has the document, text version and start of each piece.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    firsts = np.cumsum(sizes) - sizes
    strings = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), strings)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
    # Positions count through the pieces in the order of their places; repeated rows share them.
    ordered = np.lexsort(places.T[::-1])
    new = np.concatenate(([True], (places[ordered][1:] != places[ordered][:-1]).any(axis=1)))
    position = np.empty(len(pieces), np.int64)
    position[ordered] = np.cumsum(strings[ordered] * new) - strings[ordered]
    position = position[piece] + within
    ranks = prefix_ranks(np.frombuffer(b"".join(pieces), np.uint8), length)[firsts[piece] + within]
    suffixes = np.lexsort((position, ranks))
    ranks, position = ranks[suffixes], position[suffixes]
    if keep == "none":
        same = ranks[1:] == ranks[:-1]
        long = np.concatenate(([False], same)) | np.concatenate((same, [False]))
    else:
        before, after = nearest_smaller(position), len(position) - 1 - nearest_smaller(position[::-1])[::-1]
        long = (before >= 0) & (ranks[before] == ranks)
        long |= (after < len(ranks)) & (ranks[np.minimum(after, len(ranks) - 1)] == ranks)
    matched = np.zeros(len(piece), bool)
    matched[suffixes[long]] = True
    flips = np.flatnonzero(np.diff(np.concatenate(([0], matched.view(np.int8), [0]))))
    for begin, end in flips.reshape(-1, 2).tolist():
        while begin < end:  # a run of matches may go on in the next piece
            stop = min(end, begin + int(strings[piece[begin]] - within[begin]))
            yield int(piece[begin]), int(within[begin]), stop - begin
            begin = stop


def _match_groups(length: int, keep: str):
    """Read anchor-sorted edge rows and match each run of whole anchors of about a megabyte."""
    def matches(rows: list[tuple]) -> pa.RecordBatch:
        places = np.array([row[1:4] for row in rows], np.int64)
        found = np.array(list(suffix_matches([row[4] for row in rows], places, length, keep)), np.int64).reshape(-1, 3)
        docs, versions, starts = places[found[:, 0]].T
        return pa.RecordBatch.from_arrays(
            [pa.array(docs), pa.array(versions), pa.array((starts + found[:, 1]).astype(np.int32)),
             pa.array(found[:, 2].astype(np.int32))], ["doc", "version", "start", "strings"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns[:5]), strict=True):
                if size > 1 << 20 and row[0] != waiting[-1][0]:
                    yield matches(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[4])
        if waiting:
            yield matches(waiting)
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
                data = (text.as_py() or "").encode()
                merged: list[list[int]] = []
                for start, strings in sorted((f["start"], f["strings"]) for f in found.as_py() or ()):
                    end = start + strings - 1 + length
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(x for span in merged for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans.append([{"start": a, "end": b} for a, b in merged])
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len((t.as_py() or "").encode()) for t in batch.column("text")],
                                                  pa.int64()),
                 pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])
    return run


def remove_repeated_text(docs: DataFrame, length: int = 200, keep: str = "first") -> DataFrame:
    """Cut byte strings of ``length`` or more that occur elsewhere in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts are
    compared as UTF-8 bytes, within and across documents, and a match never
    spans two documents.  ``keep="first"`` leaves the first occurrence (least
    doc_id, then position), ``keep="none"`` none.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``removed``
    (array of start and end, in bytes) and ``kept`` (the remaining bytes, which
    may begin or end inside a character).  A null text counts as empty; texts
    shorter than ``length`` stay whole; an empty table gives an empty result.
    Different texts under one id are different documents.  Equal rows get the same
    result: with "none" they repeat each other, with "first" they count as one.
    """
    if keep not in ("first", "none"):
        raise ValueError("keep is 'first' or 'none'")
    texts = docs.select("doc_id", document_key().alias("doc"), text_version().alias("version"), "text")
    segments = texts.select("doc", "version", "text").mapInArrow(_scan(length), _SEGMENT)
    place = F.struct("doc", "version", "start")
    # Stored counts leave the joins to plain shuffles, whose frequent keys Spark can split.
    anchors = stored(segments.groupBy("anchor")
               .agg(F.count("*").alias("occurrences"), (F.min("content") != F.max("content")).alias("mixed"),
                    F.min(place).alias("first"))
               .where("occurrences > 1"))
    repeated = stored(segments.join(anchors, "anchor"))
    mixed = repeated.where("mixed").drop("first")
    contents = stored(mixed.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("first")))
    edges = mixed.join(contents, ["anchor", "content"])
    later = F.lit(True) if keep == "none" else place != F.col("first")
    whole = (repeated.where(~F.col("mixed") & later).select("doc", "version", "start", "strings")
             .unionByName(edges.where((F.col("copies") > 1) & later).select("doc", "version", "start", "strings")))
    compared = (edges.where(place == F.col("first"))
                .groupBy("doc", "version")
                .agg(F.collect_list(F.struct("anchor", "start", "strings",
                                             (F.col("occurrences") > GATHERED_OCCURRENCES).alias("frequent")))
                     .alias("edges")))
    pieces = stored(texts.select("doc", "version", "text").join(compared, ["doc", "version"]).mapInArrow(_edge_bytes(length), _EDGE))
    gathered = (pieces.where("bytes is not null").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_match_groups(length, keep), _MATCH))
    strings = pieces.where("bytes is null").select("anchor", "string_hash", "doc", "version", "start")
    equal = stored(strings.groupBy("anchor", "string_hash")
                   .agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    hashed = (strings.join(equal, ["anchor", "string_hash"]).where(later)
              .select("doc", "version", "start", F.lit(1).alias("strings")))
    found = (whole.unionByName(gathered).unionByName(hashed)
             .groupBy("doc", "version").agg(F.collect_list(F.struct("start", "strings")).alias("found")))
    return (texts.join(found, ["doc", "version"], "left").select("doc_id", "text", "found")
            .mapInArrow(_cut(length),
                        "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"))
