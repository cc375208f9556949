"""From crawled documents to token ids: language, duplicates, benchmark leaks, personal data, tokens.

``STAGES`` lists the steps in order.  Each takes the documents that the one before
kept, as (spark, docs, data_dir), and returns those it keeps with the same
columns; the last one returns token ids.  ``run`` applies them all and
stores every stage's result, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.bpe import encode_documents
from tickflow.llm.decontaminate import benchmark_leaks
from tickflow.llm.disclosure import sanitise
from tickflow.llm.langmodel import identify_languages, train_language_models
from tickflow.llm.neardup import near_duplicates
from tickflow.llm.tables import read_documents, read_table, settled, small_side
from tickflow.session import scratch_path


def _id(docs: str = "docs") -> Column:
    """What a row of the alias ``docs`` is known by: its id, or where that is null, a number made from its text."""
    return F.coalesce(F.col(f"{docs}.doc_id"), F.xxhash64(F.col(f"{docs}.text")))


def _identified(docs: DataFrame) -> DataFrame:
    return docs.alias("docs").withColumn("doc_id", _id())


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those that ``rejected`` names; rows that share an id go together."""
    ids = settled(rejected.select("doc_id").distinct())
    return docs.alias("docs").join(small_side(ids).alias("rejected"), _id() == F.col("rejected.doc_id"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts that are null, have no letter, or are unlike every language that ``lang`` names."""
    languages = identify_languages(_identified(docs), train_language_models(docs))
    return _without(docs, languages.where("rejected"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate class, and one row of it."""
    kept = _without(docs, near_duplicates(_identified(docs)).where("NOT kept"))
    repeated = settled(docs.alias("docs").groupBy(_id().alias("doc_id")).count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    kept, repeated = kept.alias("docs"), small_side(repeated).alias("repeated")
    same = _id() == F.col("repeated.doc_id")
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return _without(docs, benchmark_leaks(_identified(docs), read_table(spark, data_dir, "benchmark")))


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps all documents, with personal data and the terms that disclose it taken out of the text."""
    clean = sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, token_ids and n_tokens of every document."""
    return encode_documents(docs).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns their token ids."""
    docs, root = read_documents(spark, data_dir), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
