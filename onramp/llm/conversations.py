"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Each turn is kept, given another role or deleted, and empty
turns may be inserted.  A Viterbi search over what may come next finds the cheapest
edits.  Its survivors (the best edits for each state) form a tree of back pointers with
reference counts: branches without a survivor are freed, and once all survivors share an
ancestor, the edits up to it are final and leave the tree.

Turns are range-partitioned by conversation and turn, so a very long conversation is
searched in parts, each from every state that the part before may end in.  The parts'
results are then chained.  Only roles and faults are read for this, not texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
# What a sound conversation may hold next: state -> {role initial: next state}.
NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"},
        "user": {"a": "assistant"}, "assistant": {"u": "user"}}
ENDS = ("start", "assistant")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_PART = ("conv struct<id:{id}>, first struct<known:boolean,turn:long,role:string,hash:long>, opens string, closes string, "
         "illegal long, paths array<struct<entry:string,exit:string,cost:long,edits:string>>")


class Survivors:
    """The cheapest edits that lead from one state to each other state.

    A tree node is [parent, edits, references].  Equal costs are decided by the edits
    as text, over everything that still differs between two survivors, however long.
    ``order`` holds short texts that compare like these.
    """

    def __init__(self, entry: str):
        self.edits: list[str] = []
        root = [None, "", 1]
        self.best = {entry: (0, "", root)}
        self.pending, self.next_look = 0, 64
        self._grow(self._with_inserts({entry: (0, "", root, "")}))

    @staticmethod
    def _with_inserts(found: dict) -> dict:
        for _ in range(3):
            for state, (cost, order, node, edits) in list(found.items()):
                for initial in ROLES.keys() & NEXT[state].keys():
                    option = (cost + INSERT, order + "I", node, edits + "I")
                    target = NEXT[state][initial]
                    if target not in found or option[:2] < found[target][:2]:
                        found[target] = option
        return found

    def _grow(self, found: dict) -> None:
        """Give each survivor a node, free the branches that lost theirs, and shorten the order texts."""
        old = [node for _, _, node in self.best.values()]
        self.best = {}
        for state, (cost, order, parent, edits) in found.items():
            parent[2] += 1
            self.best[state] = (cost, order, [parent, edits, 1])
        for node in old:
            while node is not None:
                node[2] -= 1
                if node[2]:
                    break
                node = node[0]
        # Texts that begin with another one keep what follows it; the rest only need their order.
        short, head, rank = {}, None, 0
        for order in sorted({s[1] for s in self.best.values()}):
            if head is None or not order.startswith(head):
                head, rank = order, rank + 1
            short[order] = chr(rank) + order[len(head):]
        self.best = {state: (cost, short[order], node) for state, (cost, order, node) in self.best.items()}
        self.pending += 1
        if self.pending >= self.next_look:
            self._emit()

    def step(self, initial: str, cut_off: bool, must_go: bool) -> None:
        """Take the next turn, by the initial of its role and its faults."""
        found: dict = {}

        def offer(target: str, option: tuple) -> None:
            if target not in found or option[:2] < found[target][:2]:
                found[target] = option

        stay = TRUNCATED if cut_off else 0
        for state, (cost, order, node) in self.best.items():
            offer(state, (cost + DELETE, order + "D", node, "D"))
            if not must_go:
                for wanted, target in NEXT[state].items():
                    if wanted == initial:
                        offer(target, (cost + KEEP + stay, order + "K", node, "K"))
                    elif wanted in ROLES:
                        offer(target, (cost + REROLE + stay, order + "R", node, "R"))
        self._grow(self._with_inserts(found))

    def _emit(self) -> None:
        """Move the edits that all survivors share from the tree to the result."""
        path, node = [], next(iter(self.best.values()))[2]
        while node is not None:
            path.append(node)
            node = node[0]
        while path and path[-1][2] == 1 and len(path) > 1:
            self.edits.append(path.pop()[1])
        self.edits.append(path[-1][1])
        path[-1][0], path[-1][1] = None, ""
        self.pending = len(path)
        self.next_look = max(64, 2 * self.pending)

    def results(self) -> Iterator[tuple[str, int, str]]:
        """(state, cost, edits) of each survivor."""
        shared = "".join(self.edits)
        for state, (cost, _, node) in self.best.items():
            tail = []
            while node is not None:
                tail.append(node[1])
                node = node[0]
            yield state, cost, shared + "".join(reversed(tail))


def _sorted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, most: int = 2_000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, most)):
        yield pa.RecordBatch.from_pylist(some, schema)


def _search(conv_type: pa.DataType):
    schema = pa.schema([
        ("conv", pa.struct([("id", conv_type)])),
        ("first", pa.struct([("known", pa.bool_()), ("turn", pa.int64()), ("role", pa.string()), ("hash", pa.int64())])),
        ("opens", pa.string()), ("closes", pa.string()), ("illegal", pa.int64()),
        ("paths", pa.list_(pa.struct([("entry", pa.string()), ("exit", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])))])

    def parts(rows: Iterator[dict]) -> Iterator[dict]:
        """One row for each conversation of a sorted partition."""
        for number, (conv, turns) in enumerate(groupby(rows, key=lambda r: r["conv"])):
            # Only a partition's first conversation can have begun in the partition before.
            runs = {entry: Survivors(entry) for entry in (NEXT if number == 0 else ["start"])}
            first, previous, illegal = None, None, 0
            for turn in turns:
                first = first or turn
                initial = turn["role"][:1]
                for copy in range(turn["copies"]):
                    illegal += previous is not None and not _legal(previous, initial)
                    previous = initial
                    for run in runs.values():
                        run.step(initial, turn["truncated"], turn["blank"] or turn["repeats"] or copy > 0)
            yield {"conv": conv, "first": {"known": first["turn"] is not None, **{k: first[k] for k in ("turn", "role", "hash")}},
                   "opens": first["role"][:1], "closes": previous, "illegal": illegal,
                   "paths": [{"entry": entry, "exit": state, "cost": cost, "edits": edits}
                             for entry, run in runs.items() for state, cost, edits in run.results()]}

    return lambda batches: _batches(parts(_sorted_rows(batches)), schema)


def _legal(one: str, following: str) -> bool:
    return one + following in ("su", "ua", "au")


def _chain(parts: pa.Array) -> pa.Array:
    """Join the parts of each conversation, in their order, to its cheapest edits."""
    results = []
    for conversation in parts.to_pylist():
        best, illegal, closes = {"start": (0, "")}, 0, None
        for part in conversation:
            illegal += part["illegal"] + (closes is not None and not _legal(closes, part["opens"]))
            closes, found = part["closes"], {}
            for path in part["paths"]:
                if path["entry"] in best:
                    cost, edits = best[path["entry"]]
                    option = (cost + path["cost"], edits + path["edits"])
                    found[path["exit"]] = min(found.get(path["exit"], option), option)
            best = found
        cost, edits = min(best[state] for state in ENDS if state in best)
        results.append({"illegal": illegal, "cost": cost, "audit": edits})
    return pa.array(results, pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]))


def _known(turns: DataFrame) -> DataFrame:
    """The four columns used, with a blank for a missing role or text; a missing id is an id of its own."""
    return turns.select(F.struct(F.col("conv_id").alias("id")).alias("conv"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults and the cheapest repair of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken by ``turn`` (nulls first), then role and text hash.  The first
    fault of a turn counts: ``blank`` (no text but ASCII white space), ``duplicate``
    (role and text seen earlier in the conversation) or ``truncated`` (the last
    character that is no white space isn't one of ``.!?``).

    Returns one row per ``conv_id``: ``gaps`` (turn numbers missing between the least and
    the greatest), the number of turns with each fault, ``illegal`` (neighbours whose roles
    can't follow each other), ``cost`` and ``audit``, the edits in order: K keep, R give the
    role that fits, D delete, I insert an empty turn.  Of equally cheap repairs, the one
    whose audit comes first as text is taken.  Null texts are blank, null roles fit nowhere,
    rows without ``conv_id`` are one conversation, and an empty table gives no rows.
    """
    id_type = turns.schema["conv_id"].dataType
    known = (_known(turns).withColumn("blank", ~F.col("text").rlike(r"[^\x20\x09-\x0D]"))
             .withColumn("truncated", ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"))
             .withColumn("hash", F.xxhash64("text")))
    # Equal turns are counted before they are shuffled, however many there are.
    narrow = known.groupBy("conv", "turn", "role", "hash", "blank", "truncated").agg(F.count("*").alias("copies"))
    earliest = F.struct(F.col("turn").isNotNull(), "turn")
    seen = narrow.groupBy("conv", "role", "hash").agg(F.min(earliest).alias("earliest"))
    marked = (narrow.join(seen, ["conv", "role", "hash"])
              .select("conv", "turn", "role", "hash", "copies", "blank", "truncated", (earliest > F.col("earliest")).alias("repeats")))
    order = ["conv", F.asc_nulls_first("turn"), "role", "hash"]
    parts = (marked.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_search(to_arrow_type(id_type)), _PART.format(id=id_type.simpleString())))
    chained = F.arrow_udf(_chain, "illegal long, cost long, audit string")
    found = (parts.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("first", "opens", "closes", "illegal", "paths"))).alias("parts"))
             .select("conv", chained("parts").alias("found")))
    fresh = F.when(F.col("repeats"), 0).otherwise(1)
    faults = marked.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - fresh)).alias("duplicate"),
        F.sum(F.when(~F.col("blank") & F.col("truncated"), fresh).otherwise(0)).alias("truncated"))
    return (faults.join(found, "conv")
            .select(F.col("conv.id").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "found.*"))


def _repaired(audit: str, turns: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of each turn that a repair leaves or inserts."""
    before = ""
    for edit in audit:
        turn = {"role": "", "text": ""} if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else ROLES["a" if before == "u" else "u"]
        before = role[:1]
        yield edit, role, turn["text"]


def _repaired_rows(rows: Iterator[dict]) -> Iterator[dict]:
    for conv, turns in groupby(rows, key=lambda r: r["conv"]):
        for place, (edit, role, text) in enumerate(_repaired(next(turns)["text"], turns)):
            yield {"conv_id": conv["id"], "place": place, "role": role, "text": text, "edit": edit}


def _digest_rows(rows: Iterator[dict]) -> Iterator[dict]:
    for conv, turns in groupby(rows, key=lambda r: r["conv"]):
        digest, between = hashlib.sha256(), ""
        for _, role, text in _repaired(next(turns)["text"], turns):
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield {"conv_id": conv["id"], "repaired_sha256": digest.hexdigest()}


def _with_audits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Turns of each conversation in order, behind a row that holds its audit.

    A conversation is read as a stream by one task, which never holds more than a batch of it.
    """
    audits = repairs.select(F.struct(F.col("conv_id").alias("id")).alias("conv"), F.lit(None).cast("long").alias("turn"),
                            F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("kind"))
    return (audits.unionByName(_known(turns).withColumn("kind", F.lit(1))).repartition("conv")
            .sortWithinPartitions("conv", "kind", F.asc_nulls_first("turn"), "role", F.xxhash64("text")))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply the audits that ``repair_conversations`` found to the same ``turns``.

    Returns ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit`` of every turn
    that is left or inserted.
    """
    conv_type = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(conv_type)), ("place", pa.int64()), ("role", pa.string()),
                        ("text", pa.string()), ("edit", pa.string())])
    return _with_audits(turns, repairs).mapInArrow(
        lambda batches: _batches(_repaired_rows(_sorted_rows(batches)), schema),
        f"conv_id {conv_type.simpleString()}, place long, role string, text string, edit string")


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation: ``role:text`` of its turns, joined by newlines."""
    conv_type = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(conv_type)), ("repaired_sha256", pa.string())])
    return _with_audits(turns, repairs).mapInArrow(
        lambda batches: _batches(_digest_rows(_sorted_rows(batches)), schema),
        f"conv_id {conv_type.simpleString()}, repaired_sha256 string")
