"""Corpus jobs over the tables of a folder, each ``job(spark, tables_dir) -> DataFrame``.

They apply the operators of this package with production settings to whole tables:
``documents`` (``doc_id``, ``text``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedforge.llm import (attention, decontamination, html_text, infilling, licenses, packing, phrases, repetition, secrets,
                           simhash, subwords, token_files, urls, warc)
from feedforge.sources.tables import read_table
from feedforge.storage import shared_root


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with its place and edits."""
    return decontamination.leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every text by word counts and by the attention model."""
    return attention.score(read_table(spark, tables, "documents"), subwords.tokenizer_path(subwords.WORD_FILE))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"), words=4, radius=4)


def scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, as counts and spans."""
    found = secrets.secret_spans(F.col("text")).alias("found")
    return read_table(spark, tables, "documents").select("doc_id", found).select("doc_id", "found.*")


def filter_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge(read_table(spark, tables, "pages"), urls.train(urls.labelled_urls(spark)))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 token ids."""
    path = subwords.tokenizer_path(subwords.WORD_FILE)
    return packing.pack(read_table(spark, tables, "documents"), path, size=2048, end_id=1).drop("ids")


def write_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token-id files and list what the files hold."""
    folder = f"{shared_root(spark)}/token-files-{uuid.uuid4().hex}"
    path = subwords.tokenizer_path(subwords.BYTE_FILE)
    token_files.write_token_files(read_table(spark, tables, "documents"), folder, path, end_id=0)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def render_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Visible text of every archived page."""
    return read_table(spark, tables, "pages").select("page_id", html_text.page_text(F.col("html")).alias("text"))


def measure_repetition(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition counts of every document and whether it is kept."""
    found = repetition.repetition(F.col("text")).alias("found")
    return read_table(spark, tables, "documents").select("doc_id", found).select("doc_id", "found.*")


def scan_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence passages in all documents."""
    return licenses.licence_passages(read_table(spark, tables, "documents"))


def mine_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrases.collocations(read_table(spark, tables, "documents"))


def infill_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as training text for infilling: its form, cuts, and the digests of the
    new text and of the text restored from it."""
    docs = read_table(spark, tables, "documents")
    found = docs.select("doc_id", infilling.fill_in_middle(F.col("text"), F.col("doc_id")).alias("found")).select("doc_id", "found.*")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                        digest(infilling.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as web archives and list the records that the archives hold."""
    folder = f"{shared_root(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, tables, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        warc.page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id(F.col("refers_to")).alias("refers_to"))
