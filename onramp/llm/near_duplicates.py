"""Near-duplicate documents by word shingles: MinHash bands, odd sketches, exact confirmation.

1. Each document's set of shingles is hashed; equal sets collapse to one member.
2. MinHash bands bring similar members together.  Each member is tied to the
   first of its band only, never to all others, and the tied members form
   candidate groups.  Documents above the threshold share a band, and so a group,
   with a probability of 0.9998 at a similarity of 0.8.
3. Inside a group, the parity bitmaps of the MinHash samples ("odd sketches") are
   compared; their XOR has few bits for similar sets.  Pairs that pass, with a
   margin of five standard deviations, are confirmed on the full shingle sets.
   Members already known to be connected need no comparison, and only one link
   per connection comes out.  Large groups are compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.llm.text_arrays import LOWER, mix, range_hash, running_hash, text_slices, word_spans, word_windows
from onramp.llm.working import document_key, keyed_rows, stored, text_version
from onramp.operators.components import connected_components

BANDS, ROWS = 36, 7
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
SKETCH_MARGIN = 0.15
BLOCK_MEMBERS = 1_000
BLOCK_SHINGLES = 2_000_000
_rng = np.random.default_rng(31)
_FACTORS = _rng.integers(1, 1 << 62, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = _rng.integers(1, 1 << 62, SAMPLES, dtype=np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, with A-Z lower-cased.

    A text of fewer than ``width`` words has one shingle, all its words; a text
    without words has none.
    """
    for part in text_slices(texts):
        part = part._replace(data=LOWER[part.data])
        starts, ends, firsts = word_spans(part)
        words = range_hash(running_hash(part.data), starts, ends)
        windows, at = word_windows(words, firsts, width)
        bounds = np.searchsorted(at, firsts)
        for row in range(part.last - part.first):
            if bounds[row] < bounds[row + 1]:
                yield np.unique(windows[bounds[row]:bounds[row + 1]])
            else:
                few = words[firsts[row]:firsts[row + 1]]
                short, _ = word_windows(few, np.array([0, len(few)]), max(len(few), 1))
                yield short ^ np.uint64(len(few))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """``SAMPLES`` MinHash values of a non-empty set."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at:at + 1024, None] * _FACTORS).min(axis=0), out=least)
    return least


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """Parity bitmap of MinHash samples: each sample flips one bit."""
    bits = np.bincount((mix(least ^ _SALTS) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(bits.astype(np.uint8) & 1).view(np.uint64)


def most_sketch_bits(similarity: float) -> float:
    """Bits that differ between the sketches of two sets of this similarity, on average."""
    return SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS))


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, bands = [], [], []
            for shingles in shingle_sets(batch.column(2), width):
                sizes.append(len(shingles))
                if not len(shingles):
                    contents.append(None)
                    bands.append(None)
                    continue
                contents.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                rows = min_hashes(shingles).reshape(BANDS, ROWS)
                band = np.arange(BANDS, dtype=np.uint64)
                for i in range(ROWS):
                    band = mix(band * np.uint64(31) + rows[:, i])
                bands.append(band.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc", "id", "n_shingles", "contents", "bands"])
    return run


def linked_members(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> np.ndarray:
    """Component number of each set, over links of at least ``percent`` similarity.

    If ``blocks`` has two values, only sets of different blocks are compared.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    order = np.argsort(sizes, kind="stable")
    sizes, sets, blocks = sizes[order], [sets[i] for i in order], blocks[order]
    sketches = np.array([odd_sketch(min_hashes(s)) for s in sets])
    most_bits = most_sketch_bits(percent / 100 - SKETCH_MARGIN)
    vocabulary, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    numbers = np.split(numbers, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(vocabulary), bool)
    component = np.arange(len(sets))
    across = blocks[0] != blocks[-1] or len(np.unique(blocks)) > 1
    for i in range(len(sets) - 1):
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        others = np.arange(i + 1, last)
        others = others[component[others] != component[i]]
        if across:
            others = others[blocks[others] != blocks[i]]
        if len(others):
            others = others[np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1) <= most_bits]
        if not len(others):
            continue
        marked[numbers[i]] = True
        firsts = np.cumsum(sizes[others]) - sizes[others]
        shared = np.add.reduceat(marked[np.concatenate([numbers[j] for j in others])].astype(np.int64), firsts)
        marked[numbers[i]] = False
        for j in others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]:
            component[component == component[j]] = component[i]
    result = np.empty(len(sets), np.int64)
    result[order] = component
    return result


def _links(width: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        docs = group.column("doc").to_numpy()
        text = group.column("text").combine_chunks()
        text = text if isinstance(text, pa.Array) else pa.concat_arrays(text.chunks)
        component = linked_members(list(shingle_sets(text, width)), group.column("block").to_numpy(), percent)
        root = np.full(len(docs), np.iinfo(np.int64).max)
        np.minimum.at(root, component, docs)
        return pa.table({"src": docs, "dst": root[component]}).filter(pa.array(docs != root[component]))
    return run


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Connect documents whose shingle sets have at least ``percent`` Jaccard similarity.

    ``docs`` has ``doc_id`` and ``text``; a shingle is ``width`` words.  Returns
    one row per row of ``docs``: ``row`` (its columns as they were), ``doc`` (its
    key), ``n_shingles`` and ``component`` (the least key that links lead to).
    Null texts and texts without words are linked with nothing; documents with
    equal shingle sets are linked, whatever their number.  Different texts under one
    id are compared each by itself.
    """
    # Inside, a document is the hash of its id and text, as an id can stand for several texts.
    texts = docs.select(F.xxhash64(document_key(), text_version()).alias("doc"), document_key().alias("id"), "text")
    signatures = stored(texts.mapInArrow(_signatures(width), "doc long, id long, n_shingles long, contents binary, bands array<long>"))
    members = stored(signatures.where("contents is not null").groupBy("contents")
                     .agg(F.min(F.struct("doc", "n_shingles", "bands")).alias("first"), F.min("id").alias("id"))
                     .select("contents", "id", "first.*"))
    bands = members.select("doc", F.explode("bands").alias("band"))
    heads = stored(bands.groupBy("band").agg(F.min("doc").alias("head"), F.count("*").alias("size")).where("size > 1"))
    ties = stored(bands.join(heads, "band").where("doc <> head").select(F.col("doc").alias("src"), F.col("head").alias("dst"))
                  .distinct())
    groups = connected_components(ties.select(F.col("src").alias("node")), ties)
    sized = groups.join(members.select(F.col("doc").alias("node"), "n_shingles"), "node")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    counts = sized.groupBy("component").agg(blocks.alias("blocks"))
    # Block b of a group meets every other block once; a group of one block meets itself.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = (groups.join(counts, "component").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.col("node").alias("doc"), "component", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    links = stored(texts.drop("id").join(tasks, "doc").groupBy("component", "low", "high")
                   .applyInArrow(_links(width, percent), "src long, dst long"))
    found = connected_components(links.select(F.col("src").alias("node")), links)
    classes = stored(members.join(found, F.col("doc") == F.col("node"), "left")
                     .select("contents", "id", F.coalesce("component", "doc").alias("group")))
    least = classes.groupBy("group").agg(F.min("id").alias("component"))
    labels = (signatures.join(classes.drop("id").join(least, "group"), "contents", "left")
              .select(F.col("doc").alias("key"), F.col("id").alias("doc"), "n_shingles", F.coalesce("component", "id").alias("component")))
    return (keyed_rows(docs).withColumn("key", F.xxhash64("doc", F.xxhash64("row.text")))
            .join(labels.dropDuplicates(["key", "doc"]), ["key", "doc"]).select("row", "doc", "n_shingles", "component"))
