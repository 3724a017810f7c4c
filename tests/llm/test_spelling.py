"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from tessera.llm import spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_forms(counts, ratio):
    found = {}
    for word, n in counts.items():
        near = [v for v in counts if one_edit_apart(word, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form = best if best and counts[best] >= ratio * n else None
        found[word] = [form, word, n, len(near), counts[form] if form else None]
    for word in found:
        root = word
        while found[root][0]:
            root = found[root][0]
        found[word][1] = root
    return {(word, *rest) for word, rest in found.items()}


@pytest.mark.parametrize("list_words", [3, 30, 1000])
def test_forms_match_a_comparison_of_all_pairs(spark, list_words):
    """Made-up words over few letters, so that many are near each other and share grams."""
    draw = random.Random(list_words)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randint(6, 11))) for _ in range(250)}
    words |= {w[:k] + draw.choice("abcé") + w[k + draw.choice([0, 1]) :] for w in words for k in [draw.randrange(len(w))]}
    counts = {w: int(5 ** draw.uniform(0.5, 5)) for w in sorted(words)}
    chain = {"zzzzzzyy": 5, "zzzzzzyyx": 30, "zzzzzzyyxx": 200, "zzzzzzyyxxx": 1200}
    counts |= chain
    texts = [" ".join([w] * n) for w, n in counts.items()]
    docs = spark.createDataFrame([(k, t, "word") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    found = {tuple(r) for r in spelling.spelling_forms(spark, docs, list_words=list_words).collect()}
    expected = plain_forms({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}, 5)
    assert found == expected
    assert {r[2] for r in found if r[0] in chain} == {"zzzzzzyyxxx"}


def test_words_of_odd_texts(spark):
    text = "ABCDEFÉ abcdefÉ,abcdefé_1abcdef÷×ÿ Łabcdefg İabcdefg abcdefg"
    docs = spark.createDataFrame([(t,) for t in [None, "", text, text, "short"]], "text string")
    found = {r.word: r.n for r in spelling.word_counts(docs, min_count=1).collect()}
    assert found == Counter({"abcdefÉ": 4, "abcdefé": 2, "abcdef÷×ÿ": 2, "abcdefg": 6})
    assert spelling.spelling_forms(spark, docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="share no gram"):
        spelling.spelling_forms(spark, docs, min_letters=5)


def test_near_words_are_looked_up_in_stored_lists(spark):
    words = ["abcdef", "abcdeg", "abcdefg", "bcdefg", "abcdefgh", "éabcdef", "stuvwxyz", "stuvwxyzstuvwxyz"]
    found = spelling.near_words(spark, spark.createDataFrame([(w,) for w in words], "word string"))
    assert sorted(map(tuple, found.collect())) == sorted((a, b) for a in words for b in words if one_edit_apart(a, b))
    # Otherwise Python would work the lists out again for every join that reads them.
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()
