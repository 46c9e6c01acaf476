"""Corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

import itertools
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from onramp.llm.cover_tree import linked_vectors
from onramp.llm.language_id import predict_language, reference_texts
from onramp.llm.licenses import NOTICES, license_notices, scan_licenses
from onramp.llm.line_dedup import drop_repeated_lines
from onramp.llm.mixing import copies_to_take, mix_sources, source_targets
from onramp.llm.near_duplicates import near_duplicate_groups
from onramp.llm.packing import pack_documents, packing_patterns
from onramp.llm.quality_rules import judge_documents
from onramp.llm.queries import tokenizer_file
from onramp.llm.repeated_text import remove_repeated_text
from onramp.llm.token_counts import section_token_counts

# "doc", "row" and "size" also name columns that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, row int, size double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _made_up_texts():
    """Random words, with a shared passage, near copies, periodic text and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    def prose(n):
        return " ".join(rng.choices(words, k=n)) + rng.choice([".", "\n", " end\n"])
    passage, base = prose(60), prose(120)
    texts = ["".join(prose(rng.randint(3, 40)) for _ in range(4)) for _ in range(25)]
    texts += [prose(20) + passage + prose(20) for _ in range(4)]
    texts += [base + prose(3) for _ in range(5)] + [base] * 3
    texts += [None, "", " \n\t", "x", "one two", "A Shared Line Of Some Length\r\nother", "a" * 700, "abc" * 150,
              "\n".join(["  a shared line of some length", "A SHARED LINE OF SOME LENGTH"]),
              "a shared line of some length\n#$% |", "x " * 300]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, f"s{i % 3}" if i % 4 else None, 0, "x", 1, 0.5) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def odd(spark):
    """A repeated row, and rows without an id."""
    row = (7, "some words in a row", None, "s", 0, "x", 1, 0.5)
    return spark.createDataFrame([row, row, (None, "no id here", *row[2:]), (None, None, *row[2:])], SCHEMA)


def _by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("keep", ["none", "first"])
def test_repeated_text(docs, texts, keep):
    size, where = 60, defaultdict(list)
    raw = {i: (t or "").encode() for i, t in texts.items()}
    for i, data in raw.items():
        for k in range(len(data) - size + 1):
            where[data[k:k + size]].append((i, k))
    got = _by_id(remove_repeated_text(docs, length=size, keep=keep))
    assert len(got) == len(texts)
    for i, data in raw.items():
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - size + 1):
            places = where[data[k:k + size]]
            if len(places) > 1 and (keep == "none" or min(places) != (i, k)):
                gone[k:k + size] = True
        assert got[i]["kept"] == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert sum(s["end"] - s["start"] for s in got[i]["removed"]) == gone.sum()


def test_repeated_text_with_very_frequent_anchors(docs, monkeypatch):
    import onramp.llm.repeated_text as module
    usual = {i: r["kept"] for i, r in _by_id(remove_repeated_text(docs, length=100, keep="first")).items()}
    monkeypatch.setattr(module, "GATHERED_OCCURRENCES", 2)
    assert {i: r["kept"] for i, r in _by_id(remove_repeated_text(docs, length=100, keep="first")).items()} == usual


def test_repeated_lines(docs, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    got = {r["row"]["doc_id"]: r for r in drop_repeated_lines(docs, min_chars=20, min_documents=3).collect()}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (got[i]["kept"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_a_line_in_every_partition_is_kept_once(spark):
    rows = spark.range(0, 3000, 1, 20).select(F.col("id").alias("doc_id"), F.lit("the very same line everywhere").alias("text"))
    got = drop_repeated_lines(rows).where("n_dropped = 0").collect()
    assert [r["row"]["doc_id"] for r in got] == [2999]


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, texts, width, percent):
    sets = {}
    for i, t in texts.items():
        words = WORD.findall((t or "").lower())
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    parent = {i: i for i in sets}

    def find(i):
        return i if parent[i] == i else find(parent[i])
    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    got = {r["row"]["doc_id"]: (r["n_shingles"], r["component"]) for r in near_duplicate_groups(docs, width, percent).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}
    assert len({find(i) for i in sets}) < len(sets) - 5


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    import onramp.llm.near_duplicates as module
    monkeypatch.setattr(module, "BLOCK_MEMBERS", 5)
    # Made-up near copies: a common text with one word of their own.
    rows = [(i, " ".join(f"w{k}" for k in range(100)) + f" own{i}") for i in range(40)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("component").distinct().collect()
    assert [r["component"] for r in got] == [0]


def test_source_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 50), (None, 850)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # Weights 3, 1, 2, 3 of 3,000 words: a and c fill up at twice their size; the other two share 2,700 by 1 to 3,
    # which is more than null's 1,700, so b takes the rest.
    assert got == pytest.approx({"a": 200, "c": 100, None: 1700, "b": 1000})


def test_mix_takes_whole_documents_near_the_targets(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), (F.col("id") % 5).cast("string")).alias("source"),
                                    F.repeat(F.lit("w "), (F.col("id") % 97).cast("int")).alias("text"))
    taken = copies_to_take(rows)
    per_source = taken.groupBy(F.col("doc_id") % 5).agg(F.sum(F.col("size") * F.col("copies")).alias("words"), F.max("target").alias("target")).collect()
    assert all(abs(r["words"] / r["target"] - 1) < 0.02 for r in per_source)
    assert taken.agg(F.max("copies")).first()[0] <= 2
    assert mix_sources(rows).count() == taken.agg(F.sum("copies")).first()[0]
    assert sorted(mix_sources(rows).collect()) == sorted(mix_sources(rows).collect())


def test_mix_counts_copies_by_source_and_size(spark):
    schema = "doc_id long, text string, source string"
    shared = spark.createDataFrame([(None, "three equal words", "a"), (None, "three equal words", "b")], schema)
    assert Counter(r["source"] for r in mix_sources(shared).collect()) == {"a": 2, "b": 1}
    sizes = spark.createDataFrame([(7, "w " * n, None) for n in range(1, 21)], schema)
    expected = {r["size"]: r["copies"] for r in copies_to_take(sizes).where("copies > 0").collect()}
    assert Counter(r["text"].count("w") for r in mix_sources(sizes).collect()) == expected


def test_licence_notices(spark):
    rows = [(1, "words\nReleased under the MIT license\nmore"), (2, "Licensed under the Apache\nLicense, Version 2.0."),
            (3, "the license of a driver"), (4, None), (5, "")]
    got = {(r["doc_id"], r["license"]): r["line"] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "MIT"): 1, (2, "Apache-2.0"): -1}


def test_licence_notices_in_longer_texts(spark):
    full = dict(license_notices()[-5:])
    grant = next(part for part in full["MIT"].split("\n\n") if part.startswith("Permission"))
    gpl = max((notice for name, notice in NOTICES if name == "GPL-3.0"), key=len)
    header = "\n".join(f"# {line}" for line in textwrap.wrap(gpl, 78))
    bsd = "\n".join(textwrap.wrap(next(notice for name, notice in NOTICES if name == "BSD-3-Clause"), 60))
    code = "\nimport os\n\n\ndef main(path):\n    return os.stat(path)\n" * 5
    # The holder is made up for the test.
    texts = {"MIT": [full["MIT"].replace("<year> <copyright holders>", "2020 Jane Doe"), grant.replace("\n", " "),
                     "Copyright 2020 Jane Doe. Released under the MIT License."],
             "GPL-3.0": [header + code, code + full["GPL-3.0"]], "BSD-3-Clause": [bsd + code],
             "Apache-2.0": ["The tool is small and quick. Licensed under the Apache License, Version 2.0. It needs no setup at all."]}
    rows = [(f"{name} {n}", text) for name, some in texts.items() for n, text in enumerate(some)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(doc, doc.split()[0]) for doc, _ in rows}


def test_licence_likeness_counts_repeated_bigrams(spark):
    notice = spark.createDataFrame([("X", "a b a b c")], "license string, notice string")
    texts = {1: "A, b a b c.", 2: "a b c a b", 3: "a b c d e", 4: "a b " * 9, 5: "a"}
    found = scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), notice, likeness=0.5)
    # The notice has "a b" twice, "b a" and "b c" once.
    assert {r["doc_id"]: r["likeness"] for r in found.collect()} == {1: 1.0, 2: 0.75, 3: 0.5}


def test_lines_are_sections_with_their_breaks(spark):
    row = spark.createDataFrame([(1, "é a\n\nb"), (None, None)], "doc_id long, text string")
    got = section_token_counts(row, tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    assert [(r["doc_id"], r["section"], r["start"], r["end"]) for r in got] == [(1, 0, 0, 4), (1, 1, 4, 5), (1, 2, 5, 6), (None, 0, 0, 0)]


@pytest.mark.parametrize("rule", ["first_byte", "most_bytes"])
def test_section_tokens_add_up(docs, rule):
    rows = section_token_counts(docs, tokenizer_file("byte_bpe_50k.tiktoken"), rule=rule)
    sums = rows.groupBy("doc_id").agg(F.sum("n_tokens").alias("sum"), F.max("doc_tokens").alias("whole"))
    assert sums.where("sum <> whole").count() == 0 and sums.count() == docs.count()


def test_boundary_tokens_follow_the_rule(spark):
    # " hello" is one token of six bytes; the boundary lies after its first two.
    row = spark.createDataFrame([(1, "a hello")], "doc_id long, text string")
    spans = F.array(*(F.struct(F.lit(n).alias("name"), F.lit(a).alias("start"), F.lit(b).alias("end"))
                      for n, a, b in (("x", 0, 3), ("y", 3, 7))))
    for rule, expected in (("first_byte", [2, 0]), ("most_bytes", [1, 1])):
        got = section_token_counts(row, tokenizer_file("byte_bpe_50k.tiktoken"), spans, rule).orderBy("section").collect()
        assert [r["n_tokens"] for r in got] == expected


def test_quality_measures(docs, texts):
    got = {r["row"]["doc_id"]: r for r in judge_documents(docs).collect()}
    for i, t in texts.items():
        words = WORD.findall(t or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_symbols"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))


def test_documents_of_a_bad_host_go_with_it(spark):
    good = " ".join(f"word{k}" for k in range(30))
    rows = [(i, "too short", "bad") for i in range(90)] + [(i, good, "bad") for i in range(90, 100)]
    rows += [(i, good, "good") for i in range(100, 300)] + [(300, "too short", "small"), (301, good, "small")]
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r["source"]: r["n"] for r in got.where("kept").groupBy("row.source").agg(F.count("*").alias("n")).collect()}
    assert kept == {"good": 200, "small": 1}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    syllables = {"en": ["the", "ing", "wh", "sh", "and"], "fr": ["eau", "ou", "é", "que", "ai"], "de": ["sch", "ei", "ü", "ung", "cht"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40)), lang)
            for i, lang in enumerate(list(syllables) * 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    references = reference_texts(table.where("doc_id < 60"))
    unseen = table.where("doc_id >= 60").select("lang", predict_language(F.col("text"), references).alias("p"))
    assert unseen.where("lang <> p.lang or p.score not between 0 and 1").count() == 0
    none = spark.createDataFrame([(None,), ("",), ("12 $ 3",)], "text string")
    for known in (references, {}):
        assert {r[0] for r in none.select(predict_language(F.col("text"), known)["lang"]).collect()} == {"und"}


def test_packing_round_trip(docs, texts):
    tokenizer, size = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), 64
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), size=size, with_ids=True).collect()
    ids, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: r["start"]):
        assert len(ids[r["doc_id"]]) == 4 * r["start"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        ids[r["doc_id"]] += r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {i: np.frombuffer(x, "<u4").tolist() for i, x in ids.items()} == {
        i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= size


def test_packing_patterns_place_every_piece():
    for histogram in ({1: 10**9}, {3: 10**6, 1000: 5, 700: 10**7, 1: 10}, {2048: 5, 2047: 1, 1: 1}, {}):
        placed = Counter()
        for pattern, count in packing_patterns(histogram, 2048):
            assert sum(pattern) <= 2048
            for length, n in Counter(pattern).items():
                placed[length] += n * count
        assert placed == histogram


def test_linked_vectors(spark, monkeypatch):
    import onramp.llm.cover_tree as module
    monkeypatch.setattr(module, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(module, "LEAF_VECTORS", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    points = centres[rng.integers(0, 12, 600)] + rng.normal(size=(600, 8)) * rng.choice([0.05, 0.4, 2], (600, 1))
    points[10] = points[11] = points[12]
    usable = points / np.linalg.norm(points, axis=1)[:, None]
    linked = usable @ usable.T >= 0.9
    component = np.arange(600)
    for _ in range(600):
        component = np.where(linked, component, 600).min(axis=1)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [None, 1.0]), (604, [])]
    got = _by_id(linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vec_id")
    assert {i: (r["n_links"], r["component"]) for i, r in got.items()} == {
        **{i: (int(linked[i].sum()) - 1, int(component[i])) for i in range(600)}, **{i: (0, i) for i in range(600, 605)}}


OPERATORS = {
    "repeated text": remove_repeated_text, "lines": drop_repeated_lines, "near duplicates": near_duplicate_groups,
    "mix": copies_to_take, "quality": judge_documents,
    "packing": lambda docs: pack_documents(docs, tokenizer_file("word_bpe_49k.json")),
    "language": lambda docs: docs.select(predict_language(F.col("text"), reference_texts(docs))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_repeated_rows_missing_ids_and_empty_tables(odd, name):
    assert OPERATORS[name](odd).count() == 4
    assert OPERATORS[name](odd.where("false")).count() == 0


def test_other_operators_on_empty_tables(spark, odd):
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert scan_licenses(odd).count() == 0
    assert section_token_counts(odd.where("false"), tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, odd):
    for rows in (docs, odd, odd.where("false")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, "")
            assert rows.schema.simpleString() == docs.schema.simpleString(), name
            rows = spark.createDataFrame(rows.collect(), docs.schema)
        assert corpus_pipeline.STAGES[-1][1](spark, rows, "").count() >= rows.count()


def test_pipeline_keeps_one_row_of_each_group(spark):
    same, other = "one text that several rows have in common", "another text under an id that is taken"
    rows = [(None, same)] * 4 + [(7, same), (8, same)] + [(9, other)] * 3 + [(9, "a third text, not like the others at all")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["text"] for r in kept.collect()) == sorted({text for _, text in rows})


def test_pipeline_returns_token_ids(spark, docs):
    pieces = corpus_pipeline.packed(spark, docs, "").collect()
    assert pieces and all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in pieces)
