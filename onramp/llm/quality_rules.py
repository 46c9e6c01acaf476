"""Quality rules that judge documents by their host as well as by themselves.

Each document is measured and put to two rules of its own (too few words, too
many words in repeated passages).  Failures are then summed per host.  A host's
failure rate is shrunk towards that of all hosts by a beta prior fitted to the
spread of the rates, so a host with few documents is not condemned by one of
them.  Documents of hosts whose shrunk rate is too high go as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onramp.llm.text_arrays import TextSlice, mix, range_hash, running_hash, text_slices, word_spans, word_windows
from onramp.llm.working import broadcast_if_small, stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURED = ", ".join(f"{name} long" for name in MEASURES)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
WINDOW = 5


def _counted(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each pair of bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def _seen_before(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For entries in document order: equal to an earlier one, and equal to any other one, of the document."""
    order = np.argsort(hashes ^ mix(docs.astype(np.uint64) + np.uint64(1)), kind="stable")
    same = (hashes[order][1:] == hashes[order][:-1]) & (docs[order][1:] == docs[order][:-1])
    earlier, other = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    earlier[order[1:][same]] = True
    other[order[1:][same]] = True
    other[order[:-1][same]] = True
    return earlier, other


def _measure(part: TextSlice) -> list[np.ndarray]:
    starts, ends, firsts = word_spans(part)
    total = running_hash(part.data)
    n_docs = part.last - part.first
    solid = (part.data & 0xC0) != 0x80  # first bytes of characters
    chars = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum(solid, out=chars[1:])
    word_chars = np.concatenate(([0], np.cumsum(chars[ends] - chars[starts])))[firsts]

    # Lines end before each \n and at the end of each document.
    breaks = np.flatnonzero(part.data == 10)
    line_starts = np.sort(np.concatenate((part.bounds[:-1], breaks + 1)))
    rows = np.searchsorted(part.bounds[1:], line_starts, "right")
    is_head = np.zeros(len(line_starts), bool)
    is_head[np.searchsorted(line_starts, part.bounds[:-1])] = True
    line_ends = np.sort(np.concatenate((breaks, part.bounds[1:])))
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, rows = line_starts[worded], line_ends[worded], rows[worded]
    again, _ = _seen_before(range_hash(total, line_starts, line_ends), rows)
    dup_lines = np.bincount(rows[again], minlength=n_docs)

    windows, at = word_windows(range_hash(total, starts, ends), firsts, WINDOW)
    _, repeated = _seen_before(windows, np.searchsorted(firsts[1:], at, "right"))
    change = np.zeros(len(starts) + 1, np.int64)
    change[at[repeated]] += 1
    change[at[repeated] + WINDOW] -= 1
    return [np.diff(firsts), np.diff(word_chars), _counted(_SYMBOL[part.data], part.bounds), dup_lines,
            _counted(np.cumsum(change[:-1]) > 0, firsts)]


def measure(text: pa.Array) -> pa.Array:
    """Words, characters in words, symbols, repeated lines and words in repeated five-word windows."""
    parts = [_measure(part) for part in text_slices(text)]
    columns = [np.concatenate([part[i] for part in parts]) if parts else [] for i in range(len(MEASURES))]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def own_rules_failed(min_words: int = 10, repeat_percent: int = 20) -> Column:
    """A document fails with too few words, or too large a share of them in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))


def host_failure_rates(verdicts: DataFrame) -> DataFrame:
    """Shrunk failure rate per host, from ``verdicts`` (host, base_failed).

    The beta prior has the mean of all documents and the strength that explains
    the spread of the hosts' rates (method of moments), between 1 and 1,000
    documents.  Returns host, documents, failed, failure_rate.
    """
    hosts = stored(verdicts.groupBy("host").agg(F.count("*").alias("documents"),
                                                F.sum(F.col("base_failed").cast("long")).alias("failed")))
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum("documents").alias("documents"),
                     F.sum("failed").alias("failed"),
                     F.sum(F.col("failed") * F.col("failed") / F.col("documents")).alias("squares")).first()
    documents = sums["documents"] or 1
    mean = (sums["failed"] or 0) / documents
    by_chance = sums["hosts"] * mean * (1 - mean) / documents
    between = max((sums["squares"] or 0) / documents - mean ** 2 - by_chance, 1e-9)
    strength = min(max(mean * (1 - mean) / between - 1, 1.0), 1000.0)
    return hosts.withColumn("failure_rate", (F.col("failed") + mean * strength) / (F.col("documents") + strength))


def judge_documents(docs: DataFrame, host: str = "source", most_failures: float = 0.5,
                    min_words: int = 10, repeat_percent: int = 20) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``docs`` has ``text`` and the column named by ``host``.  Returns one row per
    row of ``docs``: ``row`` (its columns as they were), the measures,
    ``base_failed``, ``host_failure_rate`` and ``kept``.  A document is kept if it
    passes its own rules and at most ``most_failures`` of its host's documents,
    after shrinking, fail theirs.  A null text has no words; documents without a
    host are a host of their own.
    """
    everything = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    measured = (docs.select(everything.alias("row")).withColumn("measures", F.arrow_udf(measure, _MEASURED)("row.text"))
                .select("row", "measures.*").withColumn("base_failed", own_rules_failed(min_words, repeat_percent)))
    hosts = stored(host_failure_rates(measured.select(F.col(f"row.`{host}`").alias("host"), "base_failed"))
                   .select(F.col("host").alias("of_host"), F.col("failure_rate").alias("host_failure_rate")))
    return (measured.join(broadcast_if_small(hosts), F.col(f"row.`{host}`").eqNullSafe(F.col("of_host")), "left")
            .drop("of_host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= most_failures)))
