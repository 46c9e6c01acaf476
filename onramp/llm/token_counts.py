"""Count the tokens of each section of a document from one pass over the whole document.

Tokenising sections one by one gives other tokens than the whole text does, and their
counts do not add up.  Here each document is encoded once.  The tokens' spans are
joined to the sections' spans, and a token that crosses a boundary is allocated by a
rule: to the section that holds its first byte, or to the one that holds most of it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first_byte", "most_bytes")
# The pattern tries white space from the end, which takes a stack that grows with its length.
LONG_SPACE = 100_000
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


@lru_cache(maxsize=1)
def _encoding(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, one for white space alone, and the number of bytes of each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    texts, spaces = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                     for pattern in (PATTERN, r"\s+"))
    return texts, spaces, sizes


def token_ids(text: str, tokenizer: str) -> np.ndarray:
    """Token ids of a text, also if it has very long white space.

    The pattern takes white space up to its last character, which goes with what follows,
    or all of it at the end of the text.  Long white space is cut out in just that way.
    """
    texts, spaces, _ = _encoding(tokenizer)
    ids, done = [], 0
    for space in re.finditer(f"{_SPACE}{{{LONG_SPACE},}}", text):
        end = space.end() - (space.end() < len(text))
        ids += [texts.encode_to_numpy(text[done:space.start()], disallowed_special=()),
                spaces.encode_to_numpy(text[space.start():end], disallowed_special=())]
        done = end
    return np.concatenate([*ids, texts.encode_to_numpy(text[done:], disallowed_special=())])


def line_sections(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every line of a text, with its line break."""
    breaks = np.flatnonzero(data == 10) + 1
    return np.concatenate(([0], breaks)), np.append(breaks, len(data))


def allocate(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Section of each token, from sorted section bounds; -1 or the last number if it lies outside all."""
    section = np.searchsorted(bounds, starts, "right") - 1
    if rule == "most_bytes":
        last = np.searchsorted(bounds, ends, "left") - 1
        for token in np.flatnonzero(last > section):
            edges = np.concatenate(([starts[token]], bounds[section[token] + 1:last[token] + 1], [ends[token]]))
            section[token] += int(np.diff(edges).argmax())
    return section


def _counts(tokenizer: str, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *_, sizes = _encoding(tokenizer)
        for batch in batches:
            found, names = [np.zeros((6, 0), np.int64)], []
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                data = np.frombuffer(text.encode(), np.uint8)
                first_byte = (data & 0xC0) != 0x80
                if batch.num_columns == 2:
                    starts, ends = line_sections(data)
                    characters = np.concatenate(([0], np.cumsum(first_byte)))
                    spans = characters[starts], characters[ends]
                    names.append(pa.repeat("line", len(starts)))
                else:
                    sections = batch.column(2)[row].values
                    if sections is None or not len(sections):
                        continue
                    place = np.append(np.flatnonzero(first_byte), len(data))  # byte of each character
                    spans = tuple(sections.field(n).to_numpy(zero_copy_only=False) for n in ("start", "end"))
                    starts, ends = (place[np.minimum(span, len(text))] for span in spans)
                    names.append(sections.field("name").cast(pa.string()))
                token_ends = np.cumsum(sizes[token_ids(text, tokenizer)])
                token_starts = np.concatenate(([0], token_ends))[:-1]
                # Bounds of all sections cut the text into stretches; a section adds up its own.
                bounds = np.unique(np.concatenate((starts, ends)))
                held = np.bincount(allocate(token_starts, token_ends, bounds, rule) + 1, minlength=len(bounds) + 1)[1:]
                total = np.concatenate(([0], np.cumsum(held)))
                n_tokens = total[np.searchsorted(bounds, ends)] - total[np.searchsorted(bounds, starts)]
                number = np.arange(len(starts))
                found.append(np.stack((np.full_like(number, row), number, *spans, n_tokens,
                                       np.full_like(number, len(token_ends)))))
            rows, number, start, end, n_tokens, doc_tokens = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)).cast(pa.int64()), pa.array(number.astype(np.int32)),
                 pa.concat_arrays(names) if names else pa.array([], pa.string()), pa.array(start.astype(np.int32)),
                 pa.array(end.astype(np.int32)), pa.array(n_tokens), pa.array(doc_tokens)],
                ["doc_id", "section", "name", "start", "end", "n_tokens", "doc_tokens"])
    return run


def section_token_counts(docs: DataFrame, tokenizer: str, sections: Column | None = None,
                         rule: str = "first_byte") -> DataFrame:
    """Tokens per section of each document of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of a byte-level rank file that executors can read.
    ``sections`` is an array of name, start and end (characters, end exclusive);
    lines by default.  Returns ``doc_id``, ``section`` (its number), ``name``,
    ``start``, ``end``, ``n_tokens`` and ``doc_tokens`` (of the whole document).
    Sections without gaps or overlaps add up to the whole document.  A null text
    counts as empty; a document without sections gives no row; parts of sections
    beyond the text are empty; repeated rows are counted each.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {RULES}")
    spans = [] if sections is None else [sections.alias("sections")]
    return (docs.select("doc_id", "text", *spans)
            .mapInArrow(_counts(tokenizer, rule), "doc_id long, section int, name string, start int, end int, "
                                                  "n_tokens long, doc_tokens long"))
