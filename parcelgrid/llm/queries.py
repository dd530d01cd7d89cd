"""The operators of this subpackage applied to whole tables under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from parcelgrid.llm import (html_extraction, jaccard_join, language_id, licenses, mixing, nearest, packing, phrases, quality_rules, token_files, vector_dedup, warc)
from parcelgrid.session import shared_work_dir


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies and its number of links."""
    return jaccard_join.similar_documents(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def held_out(doc_id: str = "doc_id"):
    """Documents that language models are tested on and never learn from: a fixed quarter."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    model = language_id.learn_languages(docs.where(~held_out()))
    return language_id.identify_languages(docs, model).withColumn("held_out", F.coalesce(held_out(), F.lit(False)))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    pages = _table(spark, root, "pages")
    folder = shared_work_dir(spark, "warc")
    files = warc.write_archives(warc.payload_chunks(pages), folder)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(files, folder).where("last").select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links and component by cosine."""
    return vector_dedup.similar_vectors(_table(spark, root, "embeddings"))


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to Arrow files, read them back and list where each document stands."""
    folder = shared_work_dir(spark, "tokens")
    index = token_files.write_token_files(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether the limits and the learned rules keep it."""
    return quality_rules.judge_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in packed token sequences."""
    packed = packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_extraction.extract_text(_table(spark, root, "pages"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than by chance."""
    return phrases.find_phrases(_table(spark, root, "documents"))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector, the 20 nearest ones of all."""
    return nearest.nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
