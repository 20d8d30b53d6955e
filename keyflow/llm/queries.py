"""Corpus jobs over the ``documents`` table: each applies one operator to the whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import bpe, exact_dedup, line_dedup, packing, pii, quality, sharding, simhash, substring_dedup, warc
from keyflow.llm.tables import documents
from keyflow.session import run_folder


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether it reads like the documents labelled good."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0")
    return quality.judge(documents(spark, base_dir), good, toxic_ids=labels.where("toxic = 1")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: which copy of its text stays, how many copies there are, and the text's digest."""
    return exact_dedup.copy_groups(documents(spark, base_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    found = pii.find_personal_data(documents(spark, base_dir))
    kinds = ", ".join(f"'{k}'" for k in pii.BASE_KINDS)
    listed = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in pii.BASE_KINDS),
        F.sha2(F.expr(listed.format(f"filter(found, s -> s.kind in ({kinds}))")), 256).alias("base_sha256"),
        F.expr(listed.format("found")).alias("spans"))


def corpus_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its shard of 24 with about equal bytes, and its place there."""
    return sharding.assign_shards(documents(spark, base_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, how many of them go because many documents share them, and the digest of the rest."""
    index, docs = line_dedup.LineIndex(), documents(spark, base_dir)
    index.insert(docs)
    return index.clean(docs, lambda text: hashlib.sha256(text).hexdigest()).withColumnRenamed("kept", "kept_sha256")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint, and the smallest document that near-copies lead to."""
    return simhash.near_duplicates(documents(spark, base_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def training_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per piece of a document: the training sequence of 2,048 tokens that holds it, and where."""
    return packing.pack(packing.token_pieces(documents(spark, base_dir), bpe.tokenizer_path("byte_bpe_50k.json")))


def encoded_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text decoded from them."""
    def digests(ids: str, decoded: str) -> tuple[str, str]:
        return hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    return bpe.encode_and_decode(documents(spark, base_dir), bpe.tokenizer_path("word_bpe_49k.json"), digests,
                                 "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how much of it repeats passages of 100 bytes or more from earlier, and the digest of the rest."""
    return substring_dedup.drop_copied_passages(
        documents(spark, base_dir), finish=lambda rest: hashlib.sha256(rest).hexdigest(), kept_type="string",
    ).withColumnRenamed("kept", "kept_sha256")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per web page: its record in the archives written from ``pages``, and the page whose payload it shares, if any."""
    folder = f"{run_folder(spark, 'archived_pages')}/warc"
    warc.write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), folder, date="2024-01-01T00:00:00Z")
    found = warc.read_archives(spark, folder)
    page = "cast(substring_index({}, ':', -1) as long)"
    return found.select(F.expr(page.format("record_id")).alias("page_id"), "payload_bytes",
                        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type",
                        F.expr(page.format("refers_to")).alias("refers_to"))
