"""Spelling variants against brute force, on words made up for the tests."""

import random

import pytest

from paddock.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def judged(counts):
    form = {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        best = -others[0][0] if others else None
        form[word] = (n, len(others), *((others[0][1], best) if others and best >= 5 * n else (None, None)))

    def root(word):
        return root(form[word][2]) if form[word][2] else word

    return {(word, *row, root(word)) for word, row in form.items()}


@pytest.mark.parametrize("indexed", [4096, 3])
def test_variants_equal_brute_force(spark, monkeypatch, indexed):
    monkeypatch.setattr(spelling, "INDEXED", indexed)
    r = random.Random(2)
    counts = {"".join(r.choice("abé") for _ in range(r.randrange(6, 10))): int(5 * r.paretovariate(0.4)) for _ in range(400)}
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {(x.word, x.n, x.n_near, x.form, x.form_n, x.root) for x in found} == judged(counts)
    assert len(found) == len(counts) and any(x.root not in (x.word, x.form) for x in found)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Colour colour, COLOUR;colour-colours" * 3, None, "", "short words only", "straße " * 5, "Éclair " * 5, "x" * 50_000 + " " + "ending " * 5]
    docs = spark.createDataFrame([(t, "a") for t in texts], "text string, word string")
    found = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert found == {"colour": 10, "straße": 5, "Éclair": 5, "ending": 5}


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
