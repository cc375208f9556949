"""Collocations, sequence packing and conversation repair against plain versions, on small made-up rows."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from tickflow.llm import phrases
from tickflow.llm.dialogue import FOLLOWERS, conversation_report, lightest_edits, repaired_turns
from tickflow.llm.packing import Limits, pack_examples
from tickflow.llm.phrases import PhraseTrie, mine_collocations
from tickflow.llm.tokenrecords import default_tokenizer_file

DOCS = "doc_id long, text string, lang string, phrase string, n int"


def _collocations(rows, least, top):
    """Count every phrase of one to four words, then follow the definition."""
    seen, words_in = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            words_in[lang] += len(words)
            for size in range(1, 5):
                seen.update((lang, *words[k:k + size]) for k in range(len(words) - size + 1))
    frequent = {p: a for p, a in seen.items() if a >= least and len(p) > 2}
    ranked = collections.defaultdict(list)
    for (lang, *words), a in frequent.items():
        inside = [q for q, f in frequent.items() if q[0] == lang and len(q) > len(words) + 1 and 100 * f >= 80 * a
                  and any(list(q[k:k + len(words)]) == words for k in range(1, len(q) - len(words) + 1))]
        if not inside:
            cuts = [(seen[(lang, *words[:k])], seen[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, words_in[lang], -score) for lang, own in ranked.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)}


def _phrase_rows():
    rng = random.Random(1)
    words = ["new", "York", "the", "of", "é", "Ünder", "x y", "\x00", "a" * 50, "city", "hall", "in"]
    texts = []
    for _ in range(300):
        own = rng.choices(words, k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            own.insert(rng.randint(0, len(own)), "New York City hall")
        texts.append("".join(w + rng.choice([" ", "  ", "\t", " ", " ", ". ", ",", "\n", " ! "]) for w in own))
    rows = [(t, rng.choice(["en", "en", "de", None])) for t in texts]
    return rows + [(None, "en"), ("", None), (" . \n", "fr"), ("york " * 40, "en"), *[rows[0]] * 20]


@pytest.mark.parametrize("small", [False, True])
def test_collocations_equal_plain_counts(spark, monkeypatch, small):
    if small:  # tables burst, tries are given away, texts are read in parts
        monkeypatch.setattr(phrases, "BURST", 8)
        monkeypatch.setattr(phrases, "MAX_ENTRIES", 50)
        monkeypatch.setattr(phrases, "SLICE_BYTES", 60)
        monkeypatch.setattr(phrases, "SLICE_WORDS", 7)
        monkeypatch.setattr(phrases, "RUN_HASHES", 100)
    rows = _phrase_rows()
    docs = spark.createDataFrame([(k, text, lang, "x", 1) for k, (text, lang) in enumerate(rows)], DOCS).repartition(5)
    actual = {tuple(row) for row in mine_collocations(docs, min_count=12, top=40).collect()}
    assert actual == _collocations(rows, 12, 40)
    assert {lang for lang, *_ in actual} >= {"en", "de", "und"}


def test_collocations_of_an_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_a_phrase_is_given_away_once_a_core_however_many_files(spark, monkeypatch):
    given, map_batches = [], phrases.map_batches
    monkeypatch.setattr(phrases, "map_batches", lambda *args: given.append(map_batches(*args)) or given[-1])
    docs = spark.range(0, 640, 1, 64).selectExpr("'red green blue' AS text", "'en' AS lang")
    assert {row.a for row in mine_collocations(docs).collect()} == {640}
    runs = given[-1].where("phrase != ''").groupBy("phrase").count().collect()
    assert len(runs) == 6
    assert max(row["count"] for row in runs) <= spark.sparkContext.defaultParallelism


def test_trie_gives_sorted_subtrees_with_full_counts(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 3)
    trie, expected, rng = PhraseTrie(3), collections.Counter(), random.Random(2)
    for _ in range(200):
        first, keys = rng.randint(1, 3), sorted({rng.randint(1, 5) << phrases.WORD_BITS | rng.randint(1, 5) for _ in range(4)})
        trie.add(first, keys, [2] * len(keys))
        expected.update({(first, key): 2 for key in keys})
    assert trie.entries == len(expected) and trie.nodes
    for first in trie.largest(trie.entries):
        keys, counts = trie.take(first)
        assert keys.tolist() == sorted(k for f, k in expected if f == first)
        assert counts.tolist() == [expected[first, k] for k in keys.tolist()]
    assert trie.entries == 0


@pytest.mark.parametrize("limits", [Limits(), Limits(tokens=100, segments=3, loss_tokens=40)])
def test_every_token_is_packed_once_within_all_limits(spark, limits):
    from tokenizers import Tokenizer

    tokenizer, rng = Tokenizer.from_file(default_tokenizer_file()), random.Random(3)
    text = lambda most: " ".join(rng.choices(["one", "two", "Straße", "\n", "  x"], k=rng.randint(0, most)))
    rows = [(k, text(most), text(20), 1) for k, most in enumerate([3, 30, 300, 3000] * 40)] + [(160, None, None, 1), (161, "", "only a prompt", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string, start int").repartition(3)
    pieces = pack_examples(docs, limits, prompt_col="prompt").toPandas()
    encode = lambda value: tokenizer.encode(value or "", add_special_tokens=False).ids
    for (doc, own, prompt, _), (_, parts) in zip(rows, pieces.groupby("doc_id"), strict=True):
        parts = parts.sort_values("start")
        assert [t for part in parts["token_ids"] for t in part] == encode(prompt) + encode(own) + [0]
        assert parts["start"].tolist() == [0, *parts["length"].cumsum()[:-1]]
        assert parts["loss_tokens"].sum() == len(encode(own)) + 1
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = int(sequence["length"].sum())
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert total == limits.tokens or total & (total - 1) == 0
        assert len(sequence) <= limits.segments and sequence["loss_tokens"].sum() <= limits.loss_tokens


def test_packing_keeps_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    assert sorted(pack_examples(docs).toPandas()["doc_id"].fillna(-1)) == [-1, 1, 1]
    assert pack_examples(docs.limit(0)).count() == 0


def _cheapest(turns):
    """Try all edits of a short conversation."""
    found = []

    def go(place, last, cost, edits, inserts):
        if place == len(turns) and last in ("", "a"):
            found.append((cost, edits))
        for new in FOLLOWERS[last]:
            if new in "ua" and inserts < 4:
                go(place, new, cost + 3, edits + "I", inserts + 1)
        if place < len(turns):
            role, fault = turns[place]
            go(place + 1, last, cost + 4, edits + "D", inserts)
            if fault in (None, "truncated"):
                more = 3 if fault else 0
                for new in FOLLOWERS[last]:
                    if new == role:
                        go(place + 1, new, cost + more, edits + "K", inserts)
                    if new in "ua":
                        go(place + 1, new, cost + more + 3, edits + "R", inserts)

    go(0, "", 0, "", 0)
    return min(found)


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(4)
    for _ in range(150):
        turns = tuple((rng.choice("suuaax"), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
                      for _ in range(rng.randint(0, 5)))
        ends = lightest_edits(turns)
        assert min(ends[last] for last in ("", "a") if last in ends) == _cheapest(turns)


def test_long_conversations_are_repaired_as_a_stream(spark):
    """Made-up turns; a conversation longer than one span must get the edits that it would get at once."""
    rng = random.Random(5)
    turns = [(7, k, rng.choice(["user", "assistant", "system", "tool"]), f"turn {k}.", 0) for k in range(500)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, place int").repartition(4)
    report = conversation_report(rows).first()
    ends = lightest_edits(tuple((role[0], None) for _, _, role, _, _ in turns))
    assert (report["cost"], report["audit"]) == min(ends[last] for last in ("", "a") if last in ends)
    repaired = repaired_turns(rows).orderBy("place").collect()
    assert "".join(row["edit"] for row in repaired) == report["audit"].replace("D", "")
    assert re.fullmatch("s?(ua)+", "".join(row["role"][0] for row in repaired))
    kept = [row["text"] for row in repaired if row["edit"] != "I"]
    assert kept == [text for (_, _, _, text, _), edit in zip(turns, report["audit"].replace("I", ""), strict=True) if edit != "D"]


def test_odd_turns(spark):
    """Made-up rows: nulls in every column, blank and repeated turns, a conversation of which nothing is left."""
    rows = [(1, 0, "user", "Hi."), (1, None, None, None), (1, 3, "assistant", "Yes!"), (1, 3, "assistant", "Yes!"),
            (2, None, "user", " \t"), (None, 5, "user", "Who?"), (None, 5, "assistant", "Me")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = {row["conv_id"]: tuple(row)[1:8] for row in conversation_report(turns).collect()}
    # Turns with the same number are taken by role, so the assistant speaks first in the last one.
    assert report == {1: (2, 1, 1, 0, 2, 8, "DKKD"), 2: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 1, 0, 7, "DKI")}
    assert conversation_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0
    assert repaired_turns(turns.where("conv_id = 2")).count() == 0
