"""All pairs of vectors above a cosine threshold, found with cover trees.

On the unit sphere a cosine threshold is a distance limit.  A cover tree groups the
vectors by centres: every node knows a radius that covers all vectors below it, and
each level halves the radius of the one above.  Two trees are walked together: if
the centres of two nodes are further apart than both radii and the limit, no pair
below them can be linked and the whole branch is dropped; at the leaves all cosines
are computed.  Nothing is approximate, so every pair above the threshold is found.

The top level of the tree is fitted on a bounded sample and cuts the table into
cells; cells are cut into blocks of bounded size.  Each pair of blocks whose cells
may hold links is one task.  A task returns a count of links and one connection per
vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.llm.working import stored
from onramp.operators.components import connected_components

SAMPLE_VECTORS = 5_000
MOST_CELLS = 500
BLOCK_VECTORS = 8_000
LEAF_VECTORS = 256
MOST_CHILDREN = 32
SLACK = 1e-6  # rounding of distances; only prunes less


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of unit length in double precision, filled up with zeros to ``width``.

    Scaling by the largest component first keeps the squares finite.
    """
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def spread_centres(points: np.ndarray, most: int, radius: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres far from each other, until ``radius`` covers all points or there are ``most``.

    Returns the centres' rows, each point's nearest centre and its distance.
    """
    centres = [0]
    nearest, distance = np.zeros(len(points), np.int64), _distances(points, points[:1])[:, 0]
    while len(centres) < most and distance.max() > radius:
        centres.append(int(distance.argmax()))
        new = _distances(points, points[centres[-1:]])[:, 0]
        closer = new < distance
        nearest[closer], distance[closer] = len(centres) - 1, new[closer]
    return np.array(centres), nearest, distance


@dataclass
class Node:
    """A node of a cover tree: the rows below it, all within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """Tree over ``points[rows]``; a node is a leaf if it is small or few centres cannot halve its radius."""
    centre = points[rows].mean(axis=0)
    offsets = np.linalg.norm(points[rows] - centre, axis=1)
    node = Node(rows, centre, float(offsets.max()))
    if len(rows) > LEAF_VECTORS:
        _, nearest, distance = spread_centres(points[rows], MOST_CHILDREN, node.radius / 2)
        if nearest.any() and (distance.max() <= node.radius / 2 or np.bincount(nearest).max() < len(rows) / 2):
            node.children = [cover_tree(points, rows[nearest == child]) for child in np.unique(nearest)]
    return node


def _walk(low: Node, high: Node, points: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of two trees and which of them are linked, for all pairs of leaves that have links."""
    limit, waiting = np.sqrt(2 - 2 * cosine) + SLACK, [(low, high)]
    while waiting:
        a, b = waiting.pop()
        if np.linalg.norm(a.centre - b.centre) > a.radius + b.radius + limit:
            continue
        if a.children and (not b.children or a.radius >= b.radius):
            waiting += [(child, b) for child in a.children]
        elif b.children:
            waiting += [(a, child) for child in b.children]
        else:
            for at in range(0, len(a.rows), 1000):
                linked = points[a.rows[at:at + 1000]] @ points[b.rows].T >= cosine
                rows, columns = linked.any(axis=1), linked.any(axis=0)
                if rows.any():
                    yield a.rows[at:at + 1000][rows], b.rows[columns], linked[np.ix_(rows, columns)]


def count_links(points: np.ndarray, blocks: np.ndarray, copies: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each point, copies counted, and its component, within one block or between two."""
    parts = [np.flatnonzero(blocks == block) for block in np.unique(blocks)]
    trees = [cover_tree(points, rows) for rows in parts]
    links, found = np.zeros(len(points), np.int64), []
    for rows, columns, linked in _walk(trees[0], trees[-1], points, cosine):
        links[rows] += linked @ copies[columns]
        if len(trees) == 2:
            links[columns] += copies[rows] @ linked
        found.append((rows, columns, linked))
    component, before = np.arange(len(points)), None
    while before is None or (component != before).any():
        before = component.copy()
        for rows, columns, linked in found:
            np.minimum.at(component, rows, np.where(linked, component[columns], len(points)).min(axis=1))
            np.minimum.at(component, columns, np.where(linked, component[rows][:, None], len(points)).min(axis=0))
        component = component[component]
    return links, component


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each usable vector; null for one that is null, zero or not finite throughout."""
    for batch in batches:
        digests = []
        for vector in batch.column(1):
            values = vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else np.zeros(0)
            usable = np.isfinite(values.astype(np.float64)).all() and values.any()
            digests.append(xxhash.xxh3_128_digest(np.ascontiguousarray(values).tobytes()) if usable else None)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary())], ["vec", "embedding", "contents"])


def _compare(width: int, cosine: float):
    def run(task: pa.Table) -> pa.Table:
        task = task.combine_chunks()
        vectors = pa.concat_arrays(task.column("embedding").chunks)
        vec = task.column("vec").to_numpy()
        links, component = count_links(_matrix(vectors, width), task.column("block").to_numpy(),
                                       task.column("copies").to_numpy(), cosine)
        return pa.table({"vec": vec, "links": links, "root": vec[component]}).filter(pa.array(links > 0))
    return run


def linked_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links and components of ``vectors`` (``vec_id``, ``embedding``) with at least this cosine.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors
    linked directly) and ``component`` (the least vec_id that links lead to).
    Vectors that are null, zero or hold null or non-finite components have no
    links.  Equal vectors are linked, and compared with others only once.  Shorter
    vectors count as filled up with zeros.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["embedding"].dataType.simpleString()
    digests = stored(vectors.select(F.coalesce(F.col("vec_id").cast("long"), F.xxhash64("embedding")).alias("vec"), "embedding")
                     .mapInArrow(_contents, f"vec long, embedding {kind}, contents binary"))
    distinct = stored(digests.where("contents is not null").groupBy("contents")
                      .agg(F.min(F.struct("vec", "embedding")).alias("first"), F.count("*").alias("copies"))
                      .select("contents", "first.*", "copies"))
    size = distinct.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("width")).first()
    width, n_cells = size["width"] or 1, min(MOST_CELLS, -(-size["n"] // BLOCK_VECTORS)) or 1
    sample = distinct.orderBy(F.xxhash64("vec")).limit(SAMPLE_VECTORS).select("embedding").toArrow().column(0)
    sample = _matrix(pa.concat_arrays(sample.chunks), width) if len(sample) else np.eye(1, width)
    centres = sample[spread_centres(sample, n_cells)[0]]

    @F.arrow_udf("cell int, distance double")
    def nearest(embedding: pa.Array) -> pa.Array:
        distance = _distances(_matrix(embedding, width), centres)
        return pa.StructArray.from_arrays([pa.array(distance.argmin(axis=1), pa.int32()), pa.array(distance.min(axis=1))],
                                          ["cell", "distance"])

    placed = stored(distinct.withColumn("near", nearest("embedding")).select("vec", "embedding", "copies", "near.*"))
    cells = {row["cell"]: row for row in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    blocks = np.array([-(-cells[c]["n"] // BLOCK_VECTORS) if c in cells else 0 for c in range(len(centres))])
    first = np.cumsum(blocks) - blocks
    radius = np.array([cells[c]["radius"] if c in cells else 0.0 for c in range(len(centres))])
    near = _distances(centres, centres) <= radius + radius[:, None] + np.sqrt(2 - 2 * cosine) + SLACK
    partners = [np.flatnonzero(np.repeat(row, blocks)).tolist() for row in near]
    layout = spark.createDataFrame([(c, int(first[c]), int(blocks[c]), partners[c]) for c in range(len(centres))],
                                   "cell int, first_block int, blocks int, partners array<int>")
    tasks = (placed.join(F.broadcast(layout), "cell")  # at most MOST_CELLS rows
             .withColumn("block", (F.col("first_block") + F.pmod(F.xxhash64("vec"), F.col("blocks"))).cast("int"))
             .withColumn("partner", F.explode("partners"))
             .select("vec", "embedding", "copies", "block", F.least("block", "partner").alias("low"),
                     F.greatest("block", "partner").alias("high")))
    found = stored(tasks.groupBy("low", "high").applyInArrow(_compare(width, cosine), "vec long, links long, root long"))
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    ties = found.where("vec <> root").select(F.col("vec").alias("src"), F.col("root").alias("dst"))
    components = connected_components(ties.select(F.col("src").alias("node")), ties)
    classes = (distinct.select("contents", "vec").join(links, "vec")
               .join(components, F.col("vec") == F.col("node"), "left")
               .select("contents", "links", F.coalesce("component", "vec").alias("component")))
    return (digests.select("vec", "contents").join(classes, "contents", "left")
            .select(F.col("vec").alias("vec_id"), (F.coalesce("links", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("component", "vec").alias("component")))
