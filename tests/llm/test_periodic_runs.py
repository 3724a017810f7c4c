"""Periodic runs against a plain search over all periods."""

import random

from tessera.llm import periodic_runs


def plain_runs(words, min_words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for k, same in enumerate(equal):
            if same and start is None:
                start = k
            elif not same and start is not None:
                length = k - start + period
                if length >= max(min_words, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_rest(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return b" ".join(w for k, w in enumerate(words) if k not in gone)


def test_runs_match_a_plain_search():
    draw = random.Random(1)
    for _ in range(1500):
        words = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(0, 70))]
        if words and draw.random() < 0.5:
            start = draw.randrange(len(words))
            period = 1 + draw.randrange(max(1, (len(words) - start) // 3))
            words[start:] = [words[start + k % period] for k in range(len(words) - start)]
        for min_words in (4, 12):
            runs = periodic_runs.find_runs(words, min_words)
            assert runs == plain_runs(words, min_words)
            assert periodic_runs.without_repetitions(words, runs) == plain_rest(words, runs)


def test_one_word_repeated_very_often_takes_little_time():
    assert periodic_runs.find_runs([b"x"] * 100_000) == [(0, 100_000, 1)]


def test_tables_with_odd_rows(spark):
    text = "start " + "né\tb c\n" * 5 + "end"
    docs = spark.createDataFrame([(1, text, 9), (1, text, 9), (None, text, 9), (2, None, 9), (3, "", 9), (4, " \n", 9)],
                                 "doc_id long, text string, runs long")
    found = periodic_runs.collapse_runs(docs).collect()
    assert len(found) == 6
    for row in found:
        if row.doc_id in (1, None):
            assert [tuple(r) for r in row.runs] == [(1, 15, 3)] and row.collapsed_text == "start né b c end"
        else:
            assert row.runs == [] and row.collapsed_text == ""
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert digests[1][1:6] == (1, 1, 15, 3, 5000) and digests[2][1:6] == (0, None, None, None, None)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
