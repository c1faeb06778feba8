"""Toxic passages: the segment scan against brute force, and held-out accuracy on made-up texts."""

import random

import pytest

from splitledger.llm.toxicity import Scan, find_toxic_passages, fit_toxicity, maximal_segments, surprise

BAD = ["zorgish", "zorgling", "zorgmaw", "vilefrob", "snarkpest"]  # made-up words that stand for insults


def by_definition(scores):
    """Maximal segments by splitting at the best segment again and again (ties: the shortest, then the first)."""
    def split(a, b):
        options = [(-sum(scores[i:j]), j - i, i) for i in range(a, b) for j in range(i + 1, b + 1) if sum(scores[i:j]) > 0]
        if not options:
            return []
        total, size, i = min(options)
        return [*split(a, i), (i, i + size - 1, -total), *split(i + size, b)]
    return split(0, len(scores))


def test_scan_equals_the_definition():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.choice([-1, 1]) * (rng.randrange(1, 1000) + rng.random()) for _ in range(rng.randrange(0, 14))]
        found, want = maximal_segments(scores), by_definition(scores)
        assert [s[:2] for s in found] == [s[:2] for s in want]
        assert [s[2] for s in found] == pytest.approx([s[2] for s in want])


def made_up(n, seed):
    """Texts of made-up words; every fourth one is toxic and holds three to six of the bad ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(400)]
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(30, 200))]
        if i % 4 == 0:
            for _ in range(rng.randrange(3, 7)):
                text.insert(rng.randrange(len(text)), rng.choice(BAD))
        yield i, " ".join(text), int(i % 4 == 0)


def test_held_out_texts(spark):
    rows = list(made_up(1200, 2))
    docs = spark.createDataFrame([(i, t, "own") for i, t, _ in rows] + [(5000, None, "x"), (5001, "", "x"), (5002, "zorgish " * 20_000, "x")],
                                 "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 800] + [(None, 1), (3, None), (0, 1), (9999, 1)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    found = {r.doc_id: r for r in find_toxic_passages(docs, model).collect()}
    assert len(found) == docs.count()
    held = [(found[i].toxicity >= 0.7, bool(y)) for i, _, y in rows if i >= 800]
    assert sum(a == b for a, b in held) / len(held) >= 0.97
    for i, text, y in rows:
        for p in found[i].passages:
            assert any(text.encode()[p.start:p.end].decode().find(w) >= 0 for w in BAD) or not y
    assert found[5000].toxicity == found[5001].toxicity < 0.5 and not found[5000].passages


def test_many_weak_passages_are_no_surprise():
    weak = Scan(400, [(0, 0, 0.3)] * 60)
    assert surprise(weak, 0.8, 0.002) < 1 < surprise(Scan(400, [(0, 0, 12.0)]), 0.8, 0.002)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_toxicity(docs, none)
    assert 0 <= find_toxic_passages(docs, model).first().toxicity <= 1
    assert find_toxic_passages(docs.limit(0), model).count() == 0
