"""Removing repeated passages against a search over all windows, on made-up texts."""

from __future__ import annotations

import random

from orderloom.llm.shared_passages import SuffixAutomaton, remove_repeated_passages


def slow_removal(docs, width):
    """``{row: (n_words, n_removed, kept)}`` from the first document of every window."""
    words = [(doc, (text or "").split(" ") if text else []) for doc, text in docs]
    first = {}
    for doc, text in words:
        for at in range(len(text) - width + 1):
            window = tuple(text[at:at + width])
            first[window] = min(first.get(window, doc), doc)
    out = []
    for doc, text in words:
        gone = {i for at in range(len(text) - width + 1) if first[tuple(text[at:at + width])] < doc for i in range(at, at + width)}
        out.append((doc, len(text), len(gone), " ".join(w for i, w in enumerate(text) if i not in gone)))
    return sorted(out)


def sharing_texts(seed, n, letters):
    """Texts that copy stretches of each other, over few or many words."""
    draw = random.Random(seed)
    texts = []
    for _ in range(n):
        text = []
        for _ in range(draw.randrange(1, 6)):
            if texts and draw.random() < 0.6:
                other = draw.choice(texts)
                start = draw.randrange(len(other))
                text += other[start:start + draw.randrange(1, 40)]
            else:
                text += [f"{draw.choice('aB')}{draw.randrange(letters)}" for _ in range(draw.randrange(1, 30))]
        texts.append(text)
    ids = draw.sample(range(10 * n), n)
    return [(doc, " ".join(text)) for doc, text in zip(ids, texts)]


def test_matches_are_the_longest():
    draw = random.Random(2)
    for _ in range(100):
        known = [[draw.choice("ab") for _ in range(draw.randrange(1, 12))] for _ in range(3)]
        automaton, text = SuffixAutomaton(), [draw.choice("abc") for _ in range(20)]
        for passage in known:
            automaton.add(passage)
        parts = {tuple(p[i:j]) for p in known for i in range(len(p)) for j in range(i, len(p) + 1)}
        assert automaton.matches(text) == [max(n for n in range(at + 2) if tuple(text[at + 1 - n:at + 1]) in parts) for at in range(20)]


def test_removal_equals_brute_force(spark):
    docs = sharing_texts(3, 150, 500) + [(2_000 + i, text) for i, (_, text) in enumerate(sharing_texts(4, 100, 2))]
    docs += [(-5, "x " * 40 + "x"), (5_000, "x " * 90 + "y"), (5_001, None), (5_002, ""), docs[0], (docs[1][0], docs[2][1])]
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, version string")
    expected = slow_removal(docs, 13)
    assert sum(row[2] for row in expected) > 1000
    for crowd in (1000, 3):
        found = remove_repeated_passages(frame, shard_documents=crowd).collect()
        assert sorted(tuple(row) for row in found) == expected
    assert remove_repeated_passages(frame.limit(0)).count() == 0


def test_documents_without_an_id_are_kept(spark):
    text = " ".join(map(str, range(30)))
    frame = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    assert {row.doc_id: row.n_removed for row in remove_repeated_passages(frame).collect()} == {None: 0, 1: 0, 2: 30}
