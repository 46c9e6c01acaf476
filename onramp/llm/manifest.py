"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row has a leaf digest.  The leaves of each tree (for example, of one language) are
hashed in pairs, level by level, to the tree's subroot, and the subroots likewise to the
root.  Leaves are cut into superblocks of neighbours.  Going up, each superblock is reduced
to one node, and these nodes form the leaves of the next, much smaller round.  Going down,
the nodes outside a superblock that its proofs need are cogrouped with its leaves, so that
one call reduces the superblock again, completes the proofs and folds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onramp.llm.places import with_places
from onramp.llm.working import stored

# A step of a proof is the text to hash next, with this sign in place of the node so far.
HERE = "*"
_NODES = "tree string, place long, size long, node string"
_OUTER = "tree string, block long, steps array<string>, subroot string, root string"
_PROVED = "id string, leaf string, subroot string, root string, proof array<string>, folded_root string"


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 (hex) of a row's values, each as its UTF-8 length, a colon and its text, or ``-`` if null."""
    def field(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(block: pd.DataFrame, bits: int) -> list[list[str]]:
    """The nodes of a superblock and of each level above, up to its top; ``size`` is that of its tree."""
    levels = [block["node"].tolist()]
    for _ in range(min(bits, (int(block["size"].iloc[0]) - 1).bit_length())):
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def _steps(levels: list[list[str]], at: int) -> list[str]:
    """The proof of node ``at`` up to the top of its superblock."""
    steps = []
    for level in levels[:-1]:
        if at % 2:
            steps.append(level[at - 1] + HERE)
        else:
            steps.append(HERE + "".join(level[at + 1:at + 2]))
        at //= 2
    return steps


def _reduce(nodes: pd.DataFrame, bits: int) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    first = nodes.iloc[0]
    return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]], "size": [-(-int(first["size"]) // 2 ** bits)],
                         "node": [_levels(nodes, bits)[-1][0]]})


def _extend(nodes: pd.DataFrame, outer: pd.DataFrame, bits: int) -> pd.DataFrame:
    """The proof steps above each node, each of which is a superblock of the round below."""
    nodes, above = nodes.sort_values("place"), outer.iloc[0]
    levels = _levels(nodes, bits)
    return pd.DataFrame({"tree": nodes["tree"], "block": nodes["place"],
                         "steps": [_steps(levels, i) + list(above["steps"]) for i in range(len(nodes))],
                         "subroot": above["subroot"], "root": above["root"]})


def _prove(leaves: pd.DataFrame, outer: pd.DataFrame, bits: int) -> pd.DataFrame:
    """Reduce a superblock, join its proofs with the outer steps and fold the digests found through them."""
    leaves, above = leaves.sort_values("place"), outer.iloc[0]
    levels = _levels(leaves, bits)
    proofs, folded = [], []
    for i, node in enumerate(leaves["found"]):
        proofs.append(_steps(levels, i) + list(above["steps"]))
        for step in proofs[-1]:
            node = _hash(step.replace(HERE, node))
        folded.append(node)
    return pd.DataFrame({"id": leaves["id"], "leaf": leaves["node"], "subroot": above["subroot"], "root": above["root"],
                         "proof": proofs, "folded_root": folded})


def _blocks(nodes: DataFrame, bits: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("place", bits))


def _rounds(nodes: DataFrame, bits: int) -> list[DataFrame]:
    """``nodes`` and those of each round above; the last has one node per tree."""
    rounds, most = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while most > 1:
        rounds.append(stored(_blocks(rounds[-1], bits).groupBy("tree", "block")
                             .applyInPandas(lambda block: _reduce(block, bits), _NODES)))
        most = -(-most // 2 ** bits)
    return rounds


def _exchange(nodes: DataFrame, outer: DataFrame, bits: int, function: Callable, schema: str) -> DataFrame:
    return (_blocks(nodes, bits).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block"))
            .applyInPandas(lambda block, above: function(block, above, bits), schema))


def dataset_manifest(docs: DataFrame, leaf: Column, found: Column | None = None, tree: str = "lang", bits: int = 10) -> DataFrame:
    """Digests and proofs of all rows of ``docs``, and whether the digests found today still fit.

    ``leaf`` is the digest of a row as it was recorded, see ``record_digest``; ``found`` is
    the one to be checked (by default the same).  Rows with the same text in column ``tree``
    form a tree, ordered by ``doc_id`` (nulls first, ties by digest).  Trees are ordered
    by the UTF-8 bytes of that text, null first.  A superblock has 2 ** ``bits`` nodes.

    Returns one row per row: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` (from the
    leaf up to the root, what to hash at each step, with ``*`` for the digest so far),
    ``folded_root`` (from ``found`` through the proof) and ``verified``, whether that is the
    root.  Repeated rows are leaves of their own.  An empty table gives no rows.
    """
    rows = docs.select(F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
                       F.col("doc_id"), leaf.alias("node"), (leaf if found is None else found).alias("found"))
    leaves = (with_places(rows, "tree", F.asc_nulls_first("doc_id"), "node", "found")
              .withColumn("id", F.col("doc_id").cast("string")).drop("doc_id"))
    trees = _rounds(leaves, bits)
    subroots = trees[-1].select(F.lit("").alias("above"), "tree", "node")
    forest = _rounds(stored(with_places(subroots, "above", "tree").withColumnsRenamed({"tree": "own", "above": "tree"})), bits)
    outer = forest[-1].select("tree", F.lit(0).cast("long").alias("block"), F.array().cast("array<string>").alias("steps"),
                              F.lit("").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(forest[:-1]):
        outer = stored(_exchange(nodes, outer, bits, _extend, _OUTER))
    # The places of the forest's first round are those of the trees.
    outer = (forest[0].select("own", "place", "node").join(outer.withColumnRenamed("block", "place"), "place")
             .select(F.col("own").alias("tree"), F.lit(0).cast("long").alias("block"), "steps", F.col("node").alias("subroot"), "root"))
    for nodes in reversed(trees[1:-1]):
        outer = stored(_exchange(nodes, outer, bits, _extend, _OUTER))
    return (_exchange(leaves, outer, bits, _prove, _PROVED)
            .select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "leaf", "subroot", "root", "proof",
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
