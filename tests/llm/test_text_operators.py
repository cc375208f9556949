"""Near-duplicates, decontamination, language and quality on small made-up texts, odd rows included."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickflow.llm.decontaminate import benchmark_leaks, build_index, edit_distances, find_items
from tickflow.llm.langmodel import identify_languages, train_language_models
from tickflow.llm.linecrf import LineField, fit_line_field, line_features, score_quality, train_line_field
from tickflow.llm.neardup import connected_classes, near_duplicates
from tickflow.llm.words import shingles, text_slices, word_hashes

SCHEMA = "doc_id long, text string, kept string, component_id int, set_id int"


def _words(rng, n, letters="abcdefghij"):
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n)]


def _edited(rng, words, count):
    words = list(words)
    for place in rng.sample(range(len(words)), count):
        words[place] = "changed" + str(rng.random())[2:6]
    return words


def _frame(spark, texts):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(k, t, "x", 1, 2) for k, t in enumerate(texts)], SCHEMA)


def _classes(texts):
    """Classes by comparing all pairs of shingle sets."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root, [len(s) for s in sets]


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    base, chain = _words(rng, 150), _words(rng, 120)
    texts = [None, "", " \t\n", "one two", "ONE  two", "one two three", " ".join(_words(rng, 20_000))]
    texts += [" ".join(base)] * 3 + [" ".join(_edited(rng, base, rng.randint(1, 8))) for _ in range(60)]
    for _ in range(12):  # each is near the one before, the ends are not alike
        texts.append(" ".join(chain))
        chain = _edited(rng, chain, 2)
    texts += [" ".join(_words(rng, 40)) for _ in range(30)]
    roots, sizes = _classes(texts)
    got = {r.doc_id: r for r in near_duplicates(_frame(spark, texts)).collect()}
    assert [got[k].component_id for k in range(len(texts))] == roots
    assert [got[k].n_shingles for k in range(len(texts))] == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_of_repeated_rows_null_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    got = near_duplicates(rows).collect()
    assert len(got) == 4 and {r.component_id for r in got if r.doc_id == 1} == {1}
    assert near_duplicates(rows.limit(0)).count() == 0


def test_connected_classes_follow_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(0, 40)] + [(100, 50), (60, 100)], "a long, b long")
    got = dict(map(tuple, connected_classes(links).collect()))
    assert got == {**{k: 0 for k in range(41)}, 50: 50, 60: 50, 100: 50}


def test_word_hashes_agree_with_splitting():
    texts = ["The cat", "", "the  CAT\n", " cat the", "été cat", "x" * 5000]
    (_, data, bounds), = text_slices(pa.array(texts))
    words, at = word_hashes(data, bounds)
    names = {}
    for row, text in enumerate(texts):
        for word, own in zip(text.lower().split(), words[at[row]:at[row + 1]], strict=True):
            assert names.setdefault(word, own) == own
    assert len(set(names.values())) == len(names)
    assert np.diff(shingles(words, at, 5)[1]).tolist() == [1, 0, 1, 1, 1, 1]


def test_leaks_are_found_whole_and_edited_and_clean_texts_left_alone(spark):
    rng = random.Random(5)
    items = [_words(rng, rng.randint(12, 60)) for _ in range(20)] + [_words(rng, 300)]
    benchmark = spark.createDataFrame(
        [(k, " ".join(w)) for k, w in enumerate(items)] + [(0, " ".join(items[0])), (98, None), (99, "too short")],
        "item_id long, text string")
    texts, want = [None, "", "It is too short.", "too few, short"], {(2, 99)}
    for k, item in enumerate(items):
        noise = _words(rng, 80)
        for own in (item, _edited(rng, item, max(1, len(item) // 12)), [w.upper() + "!!" for w in item]):
            want.add((len(texts), k))
            texts.append(" ".join(noise[:40] + own + noise[40:]))
    texts += [" ".join(_words(rng, 200)) for _ in range(30)]
    got = benchmark_leaks(_frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert benchmark_leaks(_frame(spark, texts), benchmark.limit(0)).count() == 0


def test_items_with_a_quarter_of_their_words_edited_are_all_found(spark):
    rng = random.Random(7)
    items = [_words(rng, size) for size in (8, 9, 12, 15, 30, 59, 100, 128, 131, 300) for _ in range(20)]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    texts = []
    for item in items:
        own, noise = list(item), _words(rng, 60)
        for _ in range(len(item) // 4):
            place = rng.randrange(len(own))
            own[place:place + rng.randint(0, 1)] = ["changed" + str(rng.random())[2:6]] * rng.randint(0, 1)
        texts.append(" ".join(noise[:30] + own + noise[30:]))
    got = benchmark_leaks(_frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(k, k) for k in range(len(items))]


def test_edit_distance_counts_edits_anywhere_in_the_text():
    item, text = np.array([1, 2, 3, 4, 5]), np.array([9, 9, 1, 2, 7, 4, 5, 9])
    assert edit_distances(item[None], text[None]).tolist() == [1]
    assert edit_distances(item[None], text[None, :0]).tolist() == [5]


def _least_edits(item, text):
    """Word edits between ``item`` and the run of ``text`` that is nearest to it, cell by cell."""
    best = [0] * (len(text) + 1)
    for k, word in enumerate(item, 1):
        row = [k]
        for j, other in enumerate(text, 1):
            row.append(min(best[j] + 1, row[-1] + 1, best[j - 1] + (word != other)))
        best = row
    return min(best)


def _found(items, texts):
    (_, data, bounds), = text_slices(pa.array(texts))
    return {(text, item): edits for text, item, _, edits in find_items(
        build_index(list(enumerate(items))), *word_hashes(data, bounds, letters_only=True))}


def test_leaks_equal_all_items_against_all_texts():
    """Few different words, so that items and texts are alike in many places."""
    rng = random.Random(8)
    items = [rng.choices("abcdefgh", k=rng.randint(2, 30)) for _ in range(60)]
    texts = [rng.choices("abcdefgh", k=30) + _edited(rng, rng.choice(items), 2) + rng.choices("abcdefgh", k=rng.randint(0, 60)) for _ in range(60)]
    expected = {(t, i): least for t, text in enumerate(texts) for i, item in enumerate(items)
                if (least := _least_edits(item, text)) <= (len(item) // 4 if len(item) >= 8 else 0)}
    assert len(expected) > 60
    assert _found([" ".join(x) for x in items], [" ".join(x) for x in texts]) == expected


def test_items_with_a_common_opening_are_told_apart():
    rng = random.Random(9)
    opening = _words(rng, 4)
    items = [" ".join(opening + _words(rng, 4)) for _ in range(3000)]
    noise = _words(rng, 300)
    texts = [" ".join(noise + [items[7]] + noise[:50] + opening), " ".join((noise[:10] + opening) * 100)]
    assert _found(items, texts) == {(0, 7): 0}


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(6)
    kinds = {"aa": "abcdefgh", "bb": "klmnopqr"}
    rows = [(k, " ".join(_words(rng, 60, kinds[lang])), lang) for k, lang in enumerate(["aa", "bb"] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = train_language_models(docs.where("doc_id < 200"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "12 !? 🎉"), (1003, "ab" * 50_000), (1004, "日本語のテキスト" * 40)],
                                "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(docs.select("doc_id", "text").union(odd), models).collect()}
    assert all(got[k].lang_pred == lang and not got[k].rejected for k, _, lang in rows if k >= 200)
    assert [got[k].lang_pred for k in (1000, 1001, 1002)] == ["und"] * 3
    assert got[1003].lang_pred == "aa" and got[1004].rejected
    assert all(0 <= r.score <= 1 for r in got.values())
    none = identify_languages(docs, train_language_models(docs.limit(0))).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in none] == ["und"]


def test_texts_in_a_language_that_was_not_learned_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("text IS NOT NULL AND lang IS NOT NULL")
    texts = {r.lang: r.texts for r in docs.groupBy("lang").agg(F.slice(F.collect_list("text"), 1, 200).alias("texts")).collect()}
    for left_out in texts:
        models = train_language_models(docs.where(F.col("lang") != left_out))
        rejected = {lang: np.mean([r for _, _, r in models.identify(own)]) for lang, own in texts.items()}
        assert rejected.pop(left_out) > 0.85, left_out
        assert max(rejected.values()) < 0.02, (left_out, rejected)


def test_quality_on_held_out_documents(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    field = train_line_field(docs, labels.where(~held_out))
    got = score_quality(docs, field).join(labels.where(held_out), "doc_id").toPandas()
    assert (got.predicted == got.quality).mean() > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n"), (3, "\n\n")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, field).collect())
    assert {r.score for r in score_quality(odd, train_line_field(docs, labels.limit(0))).collect()} == {0.5}


def test_long_texts_teach_quality_too(spark):
    docs = spark.createDataFrame([(k, ("good words here\n", "%%% 123 ###\n")[k % 2] * 1000) for k in range(20)], "doc_id long, text string")
    field = train_line_field(docs, docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality")))
    assert all(r.predicted == 1 - r.doc_id % 2 for r in score_quality(docs, field).collect())


def test_line_marginals_match_all_labellings():
    field = LineField(np.array([0.7, -0.4]), np.array([[0.5, -0.2], [0.1, 0.9]]))
    features, texts = np.random.default_rng(0).normal(size=(5, 2)), np.array([0, 1, 5])
    got, pairs = field.marginals(features, texts)
    for low, high in ((0, 1), (1, 5)):
        total, good = 0.0, np.zeros(high - low)
        for case in range(2 ** (high - low)):
            labels = [(case >> k) & 1 for k in range(high - low)]
            weight = np.exp(sum(features[low + k] @ field.weights for k, y in enumerate(labels) if y)
                            + sum(field.steps[a, b] for a, b in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * np.array(labels)
        assert got[low:high] == pytest.approx(good / total)
    assert pairs.sum() == pytest.approx(3)
    assert fit_line_field(features, texts, np.array([1, 0])).weights.shape == (2,)


def test_every_text_has_a_line_also_empty_ones():
    (_, data, bounds), = text_slices(pa.array(["", "a\nb\n", "", "c", ""]))
    features, sizes, texts = line_features(data, bounds)
    assert np.diff(texts).tolist() == [1, 2, 1, 1, 1] and len(features) == len(sizes) == 6
