"""The text operators against plain restatements, on small made-up rows with nulls, repeats and odd texts."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from tessera.llm import bpe_text, decontamination, importance, language, language_model, line_dedup, nearest, simhash
from tessera.llm import token_codes, token_totals
from tessera.llm.word_encoder import WordEncoder, load_tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts(n=40, seed=1):
    """Made-up prose of a few syllables, with awkward texts among it."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice(["tion", "an", "ou", "É", "ß", "the", "X", "ing", "é"]) for _ in range(draw.randint(1, 4)))
    prose = [" ".join(word() + draw.choice(["", "", ",", ".", "!?", "'s"]) for _ in range(draw.randint(1, 60))) for _ in range(n)]
    return [None, "", " \t\n", "a", "<|endoftext|> x<|ENDOFTEXT|>", "1,234.5 km", "é İstanbul   　", *prose, prose[0]]


def frame(spark, found, **columns):
    rows = [(k, t, columns.get("lang"), "s", None) for k, t in enumerate(found)]
    return spark.createDataFrame(rows, DOCS)


def test_encoding_and_decoding_match_the_library(spark, tokenizer_path):
    found = texts()
    unsplit = "".join(random.Random(3).choice("abcdeéß'!1") for _ in range(3000))
    found += [unsplit, "x" * 2500, "é" * 900 + "'s" * 500]
    tokenizer = load_tokenizer(tokenizer_path)
    docs = frame(spark, found).unionByName(spark.createDataFrame([(0, "again", None, None, 1)], DOCS))
    encoded = bpe_text.encode(docs, tokenizer_path, piece_chars=128)
    rows = bpe_text.decode(encoded, tokenizer_path).collect()
    assert len(rows) == len(found) + 1
    got = {(r.doc_id, bytes(r.token_ids), r.decoded_text) for r in rows}
    expected = set()
    for k, text in [*enumerate(found), (0, "again")]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.add((k, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    assert got == expected
    assert bpe_text.encode(docs.limit(0), tokenizer_path).count() == 0


def test_word_encoder_forgets_and_learns_again(tokenizer_path):
    import pyarrow as pa

    encoder = WordEncoder(tokenizer_path, kept_words=50)
    for seed in range(6):
        found = texts(8, seed)
        ids, offsets = encoder.encode(pa.array(found, pa.string()))
        for text, a, b in zip(found, offsets, offsets[1:]):
            assert ids[a:b].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_codes_round_trip_and_random_access(spark, tokenizer_path, folder):
    found = texts()
    token_codes.write_token_codes(frame(spark, found).repartition(3), f"{folder}/codes", tokenizer_path, end_id=1)
    rows = token_codes.read_token_codes(spark, f"{folder}/codes").orderBy("doc_id").collect()
    start, tokens = 0, {}
    for row, text in zip(rows, found, strict=True):
        tokens[row.doc_id] = [*load_tokenizer(tokenizer_path).encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(row.token_ids, "<u4").tolist() == tokens[row.doc_id]
        assert row.start == start
        start += len(tokens[row.doc_id])
    wanted = [(d, p) for d in (0, 7, 12) for p in (-1, 0, len(tokens[d]) - 1, len(tokens[d]))]
    picked = token_codes.look_up_tokens(spark, f"{folder}/codes", spark.createDataFrame(wanted, "doc_id long, place long"))
    assert {tuple(r) for r in picked.collect()} == {(d, p, tokens[d][p]) for d, p in wanted if 0 <= p < len(tokens[d])}


def test_levels_hold_ids_of_any_size():
    ids = np.array([0, 255, 256, 65535, 65536, 2**32 - 1, *range(0, 90000, 17)], np.uint32)
    levels = token_codes.to_levels(ids)
    assert token_codes.all_tokens(levels).tolist() == ids.tolist()
    assert [token_codes.token_at(levels, k) for k in range(len(ids))] == ids.tolist()
    assert token_codes.all_tokens(token_codes.to_levels(ids[:0])).tolist() == []


def test_simhash_groups_match_all_pairs(spark):
    base = " ".join(f"w{k}" for k in range(300))
    found = [base, base + " end", base.replace("w7 ", "v7 "), *texts(), "one two", "ONE  two"]
    prints = [simhash.fingerprint(t) for t in found]
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0
    group = list(range(len(found)))
    for a in range(len(found)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = simhash.near_duplicates_of_documents(spark, frame(spark, found)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {
        (k, f"{prints[k]:016x}", group[k]) for k in range(len(found))}
    kept = simhash.first_of_each_group(spark, frame(spark, found).unionByName(frame(spark, found)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_different_texts_with_one_id_are_all_kept(spark):
    one, other = (" ".join(f"{c}{k}" for k in range(200)) for c in "vw")
    rows = [(1, one), (1, other), (1, other), (2, one), (3, "something else"), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.first_of_each_group(spark, docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, other), (3, "something else"), (None, one)], key=str)


def test_spanning_links_connect_dense_groups():
    prints = np.unique(np.random.default_rng(0).integers(0, 1 << 16, 3000))
    src, dst = simhash.spanning_links(prints, 2)
    assert len(src) < len(prints)
    assert all((a ^ b).bit_count() <= 2 for a, b in zip(src, dst))


def test_languages_by_letters(spark):
    words = {"aa": ["kolo", "moko", "loko"], "bb": ["riti", "tiri", "nirit"]}  # made-up languages
    draw = random.Random(2)
    rows = [(k, " ".join(draw.choices(words[lang], k=9)), lang, "s", 0) for k in range(60) for lang in [("aa", "bb")[k % 2]]]
    rows += [(100, None, "aa", None, 0), (101, "12 — 3", None, None, 0), (102, "KOLO", None, None, 0)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in language.languages_of_documents(docs).collect()}
    assert all(found[r[0]].lang_pred == r[2] for r in rows[:60])
    assert found[100].lang_pred == found[101].lang_pred == "und" and found[102].lang_pred == "aa"
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 3 == 1) and 0 <= r.score <= 1 for k, r in found.items())
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_repeated_passages_keep_their_first_occurrence(spark):
    rows = [(1, "x\na\nb\n\nc\nd\ny"), (2, "z\na\nb\nc\nd\nq"), (3, "a\nb"), (4, "r\nr\nr\nr\nr"), (5, None), (6, ""),
            (7, " a \nb\nc")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, removed_lines int")
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("z\nq", 4), 3: ("a\nb", 0), 4: ("r\nr\nr", 2), 5: (None, 0), 6: ("", 0), 7: ("", 3)}


def test_benchmark_questions_with_other_values(spark):
    # Made-up questions.
    item = "On Monday morning Anna bought 12 kg of apples and gave 5 of them to her friend before Anna went home again"
    other = item.replace("Anna", "Peter").replace("12", "31").replace("5", "9")
    mixed = item.replace("Anna", "Peter", 1)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    docs = frame(spark, [f"so then. {item}", f"{other} and so on", mixed, "Nothing of the kind is asked in this text at all", None, ""])
    found = {(r.doc_id, r.item_id): r.other_values for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): False, (1, 1): True, (2, 1): True}
    assert sorted(r.doc_id for r in decontamination.remove_leaks(docs, benchmark).collect()) == [3, 4, 5]
    plan = decontamination.benchmark_leaks(docs, benchmark)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan.replace("ArrowEval", "")


def test_benchmark_copies_with_other_punctuation_or_one_changed_value(spark):
    # Made-up questions.
    item = "The old baker told Anna that Anna could take twenty warm rolls home if she came back before the shop was closed"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = frame(spark, [item.replace("Anna", "Anna,", 1), item.replace("Anna", "Peter", 1)])
    found = {r.doc_id: (r.other_values, r.coverage) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found[0] == (False, 1) and not found[1][0] and 0.5 < found[1][1] < 1


def test_benchmark_items_are_found_at_every_place_of_a_long_text(spark):
    # A made-up question and filler words.
    item = "the old baker told Anna that she could take 20 warm rolls home before the shop was closed"
    filler = [f"{a}{b}" for a in "bcdfghklmn" for b in "aeiouaeiou"]
    places = range(0, 100, 7)
    rows = [" ".join([*filler[:k], item.replace("20", str(k + 30)), *filler[k:]]) for k in places]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.benchmark_leaks(frame(spark, rows), benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(k, 1, 1.0, True) for k in range(len(rows))]
    windows = decontamination.template_windows(frame(spark, rows[:1]), "doc_id", 8).select("at").collect()
    assert sorted(r.at for r in windows) == list(range(len(rows[0].split()) - 7))


def test_long_passages_of_benchmark_items(spark):
    words = [f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(59)]  # a made-up item
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = frame(spark, ["so " + " ".join(words[20:45]) + " then", " ".join(words[:12]) + " and " + " ".join(words[40:52])])
    found = {r.doc_id: r.coverage for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {0: 18 / 52}


def test_removal_spares_ordinary_speech_and_tells_texts_apart(spark):
    # Made-up questions.
    item = "How many green bottles were still standing on the old garden wall after three of them fell"
    benchmark = spark.createDataFrame([(1, "Why?"), (2, "What is it?"), (3, item)], "item_id long, text string")
    rows = [(1, "He asked why the sun rises in the east."), (2, "Nobody knows what is it that moves them"),
            (3, f"so {item}"), (3, "a clean text under the same id"), (None, item), (None, "clean"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(r) for r in decontamination.remove_leaks(docs, benchmark).collect()}
    assert kept == {rows[k] for k in (0, 1, 3, 5, 6)}
    assert {r.item_id for r in decontamination.benchmark_leaks(docs, benchmark).collect()} == {1, 2, 3}


def test_short_benchmark_items_and_sums_are_found_by_their_words(spark):
    # Made-up questions.
    items = [(1, "Who wrote Hamlet?"), (2, "12 + 7 + 9 + 30 + 5 + 8 ="), (3, " ?! ")]
    docs = frame(spark, ["They ask: who wrote Hamlet", "so 12 + 7 + 9 + 30 + 5 + 8 = 71", "12 + 7 + 9 + 31 + 5 + 8 =", "who wrote it ?!"])
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(0, 1, 1.0, False), (1, 2, 1.0, False)}


def test_token_totals_count_each_batch_once(spark, folder):
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long"
    first = spark.createDataFrame([(1, "a", "en", "t1", 10), (2, "a", None, "t1", 5), (3, "b", "en", "t1", None)], schema)
    totals = token_totals.TokenTotals(spark, f"{folder}/totals")
    assert totals.totals().count() == 0
    assert totals.commit("load", token_totals.added(first))
    assert not totals.commit("load", token_totals.added(first))
    after = spark.createDataFrame([(1, "a", "en", "t2", 12)], schema)
    totals.commit("recount", token_totals.revised(first.where("doc_id = 1"), after))
    totals.commit("withdraw", token_totals.removed(first.where("doc_id = 3")))
    # An attempt that died before it was entered as finished does not count.
    token_totals.added(first).withColumn("documents", token_totals.F.lit(1).cast("long")).write.parquet(
        f"{folder}/totals/changes/attempt=dead")
    assert {tuple(r) for r in totals.totals().collect()} == {("a", "en", "t2", 1, 12), ("a", None, "t1", 1, 5)}


def test_corpus_totals_are_those_of_all_documents(spark, tokenizer_path):
    rows = [(1, "the cat", "en", "a", 7), (2, "the cat", "en", "a", 7), (3, "the cat", None, "b", None), (4, None, None, "b", 0)]
    withdrawn = spark.createDataFrame([(2,), (3,), (3,), (4,), (9,)], "doc_id long")
    found = token_totals.corpus_token_totals(spark, spark.createDataFrame(rows, DOCS), withdrawn, tokenizer_path, "t")
    n = len(load_tokenizer(tokenizer_path).encode("the cat", add_special_tokens=False).ids)
    assert {tuple(r) for r in found.collect()} == {("a", "en", "t", 2, 2 * n, 1, n), ("b", None, "t", 2, n, 0, 0)}


def test_resampling_prefers_the_target_and_draws_exactly(spark):
    rows = [(k, "good plain words here" if k % 2 else "spam | spam | spam", None, None, 0) for k in range(200)]
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(60)] + [(61, None, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([*rows, (200, None, None, None, 0)], DOCS)
    found = importance.resample(spark, docs, labels).collect()
    drawn = [r.doc_id for r in found if r.selected]
    assert len(found) == 201 and len(drawn) == round(201 * 30 / 61)
    assert sorted(r.draw_rank for r in found) == list(range(1, 202))
    assert sum(k % 2 for k in drawn) > 0.9 * len(drawn)


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((400, 16)) * draw.uniform(0.5, 3, (400, 1))
    vectors[50:90] = vectors[49]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [])]
    usable = nearest.usable_vectors(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v")
    found = nearest.nearest(usable.where("vec_id % 10 = 0"), usable, k=20, block_rows=150).collect()
    lists = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        lists.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 400, 10):
        scores = np.einsum("ij,j->i", vectors, vectors[q])
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(400), -scores))[:20]) & set(lists[q]))
        assert len(lists[q]) == 20
    assert hits >= 0.9 * 20 * 40
    assert lists[60][:3] == [49, 50, 51] or vectors[60] @ vectors[60] < np.sort(vectors @ vectors[60])[-1]


def test_language_model_probabilities(spark):
    draw = random.Random(5)
    found = [None, "", " ", *(" ".join(draw.choices(["a", "b", "c", "dd"], [9, 5, 2, 1], k=20)) for _ in range(60)), "zz a zz"]
    rows = [(k, t, k == len(found) - 1 or k % 5 == 0) for k, t in enumerate(found)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r for r in language_model.score_texts(spark, docs).collect()}
    tokens = {k: [*(t or "").lower().split(), None] for k, t, _ in rows}
    train = [t for k, _, out in rows if not out for t in tokens[k]]
    for k, own in tokens.items():
        base = sum(np.log10((train.count(t) + 0.5) / (len(train) + 0.5 * (len(set(train)) + 1))) for t in own)
        assert got[k].base_score == pytest.approx(base) and got[k].train_tokens == len(train)
        assert (got[k].n_tokens, got[k].n_known) == (len(own), sum(t in train for t in own))
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


def test_seating_leaves_probabilities_whole():
    counts = np.array([5, 1, 40, 3], np.uint64)
    # Two contexts of different classes.
    contexts = np.array([0, 1 << language_model.CLASS_SHIFT], np.uint64)
    part = language_model.Part({"part": 0, "word_cells": language_model.packed(np.array([2, 1, 1])),
                                "contexts": contexts.tobytes(), "context_of": language_model.packed(np.array([0, 1, 0, 1])),
                                "counts": counts.tobytes()})
    seating = part.start()
    history, taken = [], {}
    for sweep in range(4):
        history.append(language_model._as_totals(language_model._restaurant_totals(part, *seating)))
        taken[sweep] = np.bincount(part.context_of, weights=seating[0])
        if sweep < 3:
            *_, seating = part.seatings(history, taken, 0.6, 0.8)
    at = history[-1]
    root = part.probabilities(*seating[1:], at, 0.6)
    unknown = (1 + 0.6 * at.root_tables) / (at.words + 1) / (1 + at.root_customers)
    assert root.sum() + unknown == pytest.approx(1)
    assert (seating[0] >= 1).all() and (seating[0] <= part.counts).all()
    parent = part.class_probabilities(*seating[:2], root, at, 0.8)
    for k in (0, 1):
        unseen = 1 - root[part.word_of[part.classes == k]].sum()
        inherited = (1 + 0.8 * at.tables[k]) * unseen / (1 + at.customers[k])
        assert parent[part.classes == k].sum() + inherited == pytest.approx(1)


def test_each_preceding_word_is_a_context_of_its_own(spark):
    # Made-up words: both preceding words end alike, but different words follow them.
    rows = [(k, "xtion red" if k % 2 else "ytion blue", False) for k in range(80)]
    rows += [(100, "xtion red", True), (101, "xtion blue", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r.score for r in language_model.score_texts(spark, docs).collect()}
    assert got[100] > got[101] + 1


def test_digests_name_the_ids(spark, tokenizer_path):
    row = bpe_text.encoding_digests(frame(spark, ["the cat"]), tokenizer_path).first()
    ids = load_tokenizer(tokenizer_path).encode("the cat", add_special_tokens=False).ids
    assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest() and row.n_tokens == len(ids)
