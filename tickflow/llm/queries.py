"""The training-data operators applied to the tables of a data folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.bpe import token_digests
from tickflow.llm.decontaminate import benchmark_leaks
from tickflow.llm.disclosure import personal_data_report
from tickflow.llm.exactsearch import exact_top_k
from tickflow.llm.hostrank import judge_urls
from tickflow.llm.langmodel import identify_languages, train_language_models
from tickflow.llm.linecrf import score_quality, train_line_field
from tickflow.llm.neardup import near_duplicates
from tickflow.llm.packing import packed_piece_digests
from tickflow.llm.phrases import mine_collocations
from tickflow.llm.tables import read_documents, read_table
from tickflow.llm.tokenrecords import token_records_round_trip
from tickflow.llm.warc import archive_round_trip


def _fold(id_col: str, folds: int) -> Column:
    """A fixed fold of a row, so that models are judged on rows they never learned from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, so that evaluation stays honest."""
    return benchmark_leaks(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests that prove the ids and their decoding."""
    return token_digests(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """What personal data and disclosing terms each document holds, and where."""
    return personal_data_report(read_documents(spark, data_dir))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    return archive_round_trip(spark, read_table(spark, data_dir, "pages"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and which one of a class to keep."""
    return near_duplicates(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their url and their host's standing."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the rows is held out from learning."""
    docs, labels = read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    held_out = _fold("doc_id", 3) == 1
    field = train_line_field(docs, labels.where(~held_out))
    return score_quality(docs, field).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the rows is held out from learning."""
    docs = read_documents(spark, data_dir)
    held_out = _fold("doc_id", 4) == 2
    models = train_language_models(docs.where(~held_out))
    return identify_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return exact_top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and report each one as read back from the files."""
    return token_records_round_trip(spark, read_documents(spark, data_dir))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return mine_collocations(read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, a row per piece with the digest of its ids."""
    return packed_piece_digests(read_documents(spark, data_dir))
