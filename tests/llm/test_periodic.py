"""Repetition inside texts against a brute-force search, on small made-up texts."""

from __future__ import annotations

import random

import pyarrow as pa

from orderloom.llm import periodic
from orderloom.llm.queries import repetition_report


def slow_runs(words, min_words=periodic.MIN_WORDS):
    """All runs by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= period and end + period - at >= min_words:
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def repetitive(draw):
    """A text built by copying and repeating parts of itself, over very few words."""
    words = [draw.choice("ab") for _ in range(draw.randrange(1, 6))]
    while len(words) < draw.randrange(1, 260):
        way = draw.random()
        if way < 0.5:
            words *= draw.randrange(1, 6)
        elif way < 0.8:
            words.append(draw.choice("abc"))
        else:
            words += words[draw.randrange(len(words)):]
    return words[:500]


def triples(found):
    return [(r["start"], r["length"], r["period"]) for r in found["runs"]]


def test_runs_equal_brute_force():
    draw = random.Random(5)
    texts = [repetitive(draw) for _ in range(600)]
    found = periodic.search_texts(pa.array([" ".join(words) for words in texts])).to_pylist()
    assert [triples(f) for f in found] == [slow_runs(words) for words in texts]


def test_words_keep_their_case_and_runs_stay_in_their_text():
    found = periodic.search_texts(pa.array(["a b " * 3, "a b " * 3, "x A " * 3 + "x a " * 3, "É é\tb\n" * 7])).to_pylist()
    assert [triples(f) for f in found] == [[], [], [], [(0, 14, 2)]]
    assert found[3]["collapsed"] == "É é b"


def test_long_periods_and_long_texts():
    draw = random.Random(6)
    page = [f"w{draw.randrange(10_000)}" for _ in range(5_000)]
    found = periodic.search_texts(pa.array([" ".join(page * 3 + page[:70]), "a " * 200_000])).to_pylist()
    assert triples(found[0]) == [(0, 15_070, 5_000)] and found[0]["collapsed"] == " ".join(page)
    assert triples(found[1]) == [(0, 200_000, 1)] and found[1]["collapsed"] == "a"


def test_documents_with_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "one  two", "x"), (5, "a b c " * 9, "x"), (5, "a b c " * 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(periodic.mark_repetition(docs).collect(), key=lambda r: r.doc_id)
    assert [(r.n_words, len(r.runs), r.collapsed) for r in found] == [
        (0, 0, ""), (0, 0, ""), (0, 0, ""), (2, 0, "one two"), (27, 1, "a b c"), (27, 1, "a b c")]
    assert periodic.mark_repetition(docs.limit(0)).count() == 0
    report = {r.doc_id: r for r in repetition_report(docs).collect()}
    assert report[5][1:6] == (1, 0, 27, 3, 9000) and report[4][1:6] == (0, None, None, None, None)
