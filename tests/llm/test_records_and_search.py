"""Token ids, archives, personal data, url verdicts and vector search against plain versions."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickflow.llm import bpe
from tickflow.llm.disclosure import personal_data_report, sanitise
from tickflow.llm.exactsearch import exact_top_k
from tickflow.llm.hostrank import judge_urls
from tickflow.llm.tokenrecords import frame, read_token_records, token_record_digests, unframe, write_token_records
from tickflow.llm.warc import read_archives, write_archives

TEXTS = [None, "", " ", "  two  spaces \n next", "\n\n x", "don't we'll 'sit", "a" * 3000, "ab" * 400 + " x", "日本語 🎉🎉 é́",
         "x \t y  z", "1234567 89.5 $$$ ...", "<|endoftext|>", "thth" * 40, "same text", "same text"]


def _frame(spark):
    return spark.createDataFrame([(k * 2, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, token_ids int")


def test_encoding_equals_the_public_library_and_decodes_back(spark):
    import tiktoken

    with open(bpe.default_rank_file(), "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = bpe.encode_documents(_frame(spark))
    got = {r.doc_id: r.token_ids for r in tokens.collect()}
    assert got == {k * 2: library.encode_ordinary(t or "") for k, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in bpe.decode_documents(tokens).collect()} == {k * 2: t or "" for k, t in enumerate(TEXTS)}
    for row in bpe.token_digests(_frame(spark)).collect():
        ids = " ".join(map(str, got[row.doc_id]))
        assert (row.n_tokens, row.ids_sha256) == (len(got[row.doc_id]), hashlib.sha256(ids.encode()).hexdigest())


def test_token_records_are_read_back_in_any_order(spark, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    want = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS]
    index = write_token_records(_frame(spark), str(tmp_path / "records"))
    shuffled = read_token_records(index.orderBy(F.desc("doc_id")))
    assert {r.doc_id: r.token_ids for r in shuffled.collect()} == {k * 2: ids for k, ids in enumerate(want)}
    start = 0
    for row, ids in zip(token_record_digests(index).orderBy("doc_id").collect(), want, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_record_digests(write_token_records(_frame(spark).limit(0), str(tmp_path / "none"))).count() == 0


def test_a_damaged_record_is_noticed():
    record = bytearray(frame(b"payload"))
    assert unframe(bytes(record)) == b"payload"
    record[14] ^= 1
    with pytest.raises(ValueError):
        unframe(bytes(record))


def test_archives_store_equal_payloads_once(spark, tmp_path):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://c/\r\nx", "<p>é\r\n\r\nother"), (4, "u", None), (5, "u", "")]
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "warc"))
    got = {r.page_id: r for r in read_archives(index.orderBy(F.desc("page_id"))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None)}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert got[page].payload_bytes == len(payload)
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page].payload in (None, payload)


# Made-up personal data in every shape that the patterns must tell apart.
PRIVATE = ["a@b.c_d@e.f x.y@z", "1.2.3.4.5.6.7.8", "300.1.1.1 1.2.3.4 99999999999.1.1.1", "4111 1111 1111 1111 4111-1111-1111-1112",
           "+1 (377) 555-0271 2390409500648960", "é🎉 a@b.co +12345678901", "a" * 20_000 + "@", "1" * 20_000, "x@y.z" * 50, None, ""]
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, match):
    digits = [int(c) for c in match if c.isdigit()]
    luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
    return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in match.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_spans_match_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    for row in personal_data_report(docs).collect():
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items()
                 for m in re.finditer(pattern, PRIVATE[row.doc_id] or "") if _valid(kind, m[0])]
        assert row.spans == ",".join(spans)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_terms_that_give_an_address_away_are_removed(spark):
    texts = [f"zorblat {k} writes from jo@ex.org about the weather" for k in ("one", "two", "three")]
    texts += [f"the weather about number {k} is fine" for k in range(200)] + [None]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert "zorblat" not in clean[0] and "jo@ex.org" not in clean[0] and "[EMAIL]" in clean[0] and "weather" in clean[0]
    assert clean[50] == texts[50] and clean[203] is None and sanitise(docs).columns == docs.columns


def test_nothing_of_an_address_is_left_where_a_term_is_part_of_it(spark):
    """Made-up names and addresses; the name stands beside its address, within it, or both."""
    texts = ["Ask Zorblat one at j-zorblat@ex.org today", "Now Zorblat two at j-zorblat@ex.org, 10.0.0.1", "only J-ZORBLAT@ex.org here",
             "é+mail@ex.org", "4111 1111 1111 1111 and +49 30 1234567", "no data"] + [f"other text {k}" for k in range(40)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, row string, text_hash int")
    clean = sanitise(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").limit(6).collect()] == [
        "Ask [TERM] one at [EMAIL] today", "Now [TERM] two at [EMAIL], [IP]", "only [EMAIL] here",
        "é[EMAIL]", "[CARD] and [PHONE]", "no data"]


def test_pipeline_stages_define_null_and_repeated_ids(spark, sf_tiny):
    """Made-up rows: of exact copies one row stays, whatever their ids; others keep theirs."""
    words = " ".join(f"word{k}" for k in range(40))
    rows = [(1, words), (1, words), (None, words), (None, "another text of its own"), (None, "another text of its own"), (2, "a third text")]
    docs = spark.createDataFrame([(k, text, None, 7) for k, text in rows], "doc_id long, text string, lang string, rejected int")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, sf_tiny)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["a third text", "another text of its own", words]
    assert corpus_pipeline.keep_known_languages(spark, docs, sf_tiny).count() == len(rows)


def test_copies_of_documents_hide_no_disclosing_term(spark):
    # Made-up names and addresses.
    texts = [f"zorblat {k} writes from jo@ex.org about the weather" for k in ("one", "two", "three")]
    texts += [f"the weather about number {k} is fine" for k in range(200)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts * 20)], "doc_id long, text string")
    told = {r.doc_id for r in personal_data_report(docs).where("n_term > 0").collect()}
    assert told == {k for k, t in enumerate(texts * 20) if "zorblat" in t}


def test_url_rules_and_host_distrust(spark):
    link = '<a href="http://bad.example.net/es/1">'
    pages = [(1, "http://x.EXAMPLE.com/en/1", None), (2, "https://www.example.com/en/?q", ""), (3, "http://bad.example.net/es/1", ""),
             (4, "http://bad.example.net/de/", ""), (5, "http://friend.org/a#b", link), (6, "http://clean.org", ""), (7, None, None), (8, "nourl", "")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [got[k].rule for k in range(1, 9)] == ["example.com/en/", "www.example.com/en/", "net/es/"] + [None] * 5
    assert [got[k].verdict for k in range(1, 9)] == ["block", "allow", "block", "block"] + ["allow"] * 4
    assert got[4].distrust > got[5].distrust > 0 == got[6].distrust
    assert (got[2].host, got[2].path, got[5].path, got[7].host, got[8].path) == ("www.example.com", "/en/", "/a", "", "")


def test_exact_search_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    vectors = [(k, v.tolist()) for k, v in enumerate(np.round(rng.normal(size=(300, 6)), 1))]
    vectors += [(k, vectors[7][1]) for k in range(300, 340)]
    odd = [(400, None), (402, []), (404, [1.0, None] * 3), (406, [float("nan")] * 6), (408, [float("inf")] * 6)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    want = []
    for query in range(0, 340, 20):
        best = sorted((-int(whole[query] @ own), k) for k, own in enumerate(whole) if k != query)[:5]
        want += [(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    got = exact_top_k(df, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == want
    few = exact_top_k(df.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert exact_top_k(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_pipeline_stages_keep_columns_and_drop_what_they_should(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_tiny)
        assert after.columns == docs.columns, name
        docs = spark.createDataFrame(after.toPandas(), after.schema)
        assert 0 < docs.count() <= before
        before = docs.count()
    tokens = corpus_pipeline.to_tokens(spark, docs, sf_tiny)
    assert tokens.count() == before and tokens.where("n_tokens = 0").count() == 0
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, sf_tiny).count() == 0, name
