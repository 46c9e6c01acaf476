"""Tokens per line against a plain count, and long white space."""

import pytest

import onramp.llm.token_counts as module
from onramp.llm.queries import tokenizer_file
from onramp.llm.token_counts import section_token_counts, token_ids

TOKENIZER = "byte_bpe_50k.tiktoken"


def test_cut_white_space_gives_the_same_tokens(monkeypatch):
    path = tokenizer_file(TOKENIZER)
    texts = ["a" + space * n + end for space in (" ", "\n", "\t ", "　", "\xa0\n") for n in (1, 2, 3, 7, 50) for end in ("", "b", "é c", "1", "\x1c#")]
    whole = [token_ids(text, path).tolist() for text in texts + ["  ".join(texts)]]
    monkeypatch.setattr(module, "LONG_SPACE", 2)
    assert [token_ids(text, path).tolist() for text in texts + ["  ".join(texts)]] == whole


@pytest.mark.parametrize("space", [" ", "\n"])
def test_a_million_blanks_or_line_breaks(spark, space):
    rows = spark.createDataFrame([(1, f"a{space * 1_000_000}b")], "doc_id long, text string")
    counts = section_token_counts(rows, tokenizer_file(TOKENIZER))
    total, lines, whole = counts.selectExpr("sum(n_tokens)", "count(*)", "max(doc_tokens)").first()
    assert total == whole and lines == (1 if space == " " else 1_000_001)


def test_tokens_go_to_the_line_of_their_first_byte(spark):
    texts = ["one two\n\n\n  three\n", "é\n\n", "\n", "x\n y\n\t\nz" * 5, "the same row"] + ["the same row"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:-1])] + [(4, texts[-1])], "doc_id long, text string")
    encoding = module._encoding(tokenizer_file(TOKENIZER))[0]
    expected = []
    for i, text in enumerate(texts):
        counts, data, at = [0] * (text.count("\n") + 1), text.encode(), 0
        for token in encoding.encode_ordinary(text):
            counts[data[:at].count(b"\n")] += 1
            at += len(encoding.decode_single_token_bytes(token))
        expected += [(min(i, 4), line, n) for line, n in enumerate(counts)]
    got = section_token_counts(rows, tokenizer_file(TOKENIZER)).select("doc_id", "section", "n_tokens").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
