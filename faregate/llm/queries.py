"""Queries that apply the text and embedding operators to stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm import (bpe, embedding_dedup, exact_dedup, licenses, packing, quality, secret_scan, simhash,
                          unigram, url_filter)
from faregate.llm.license_texts import LICENSES, NOTICES
from faregate.llm.texts import read_llm_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of vocabulary pieces in each document, for budgeting a corpus before it is tokenized."""
    return unigram.token_counts(read_llm_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether its language's limit accepts it."""
    return quality.classify_quality(read_llm_table(spark, folder, "documents"), read_llm_table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies but for white space, and which of each group stays."""
    return exact_dedup.exact_duplicates(read_llm_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return simhash.simhash_duplicates(read_llm_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4096."""
    pieces = packing.token_pieces(read_llm_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    thin = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(thin)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and which vector of each stays."""
    return embedding_dedup.embedding_duplicates(read_llm_table(spark, folder, "embeddings"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and other secrets in each document, as counts, spans and a digest of the pattern matches."""
    docs = read_llm_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs)
    ranks = F.transform("known", lambda span: span["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}")
              for rank, kind in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_text(F.col("known")), 256).alias("base_sha256"),
                        secret_scan.span_text(F.array_sort(F.concat("known", "added"))).alias("spans"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as counts and digests."""
    path = _tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode_ids(bpe.encode_texts(read_llm_table(spark, folder, "documents"), path), path)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents, with how much of each wording is there and where."""
    return licenses.license_notices(read_llm_table(spark, folder, "documents"), LICENSES | NOTICES)


#: Which hosts and paths to take pages from; the character models judge the rest.
URL_RULES = (url_filter.Rule(True, "org"), url_filter.Rule(False, "example.org", "/es/"), url_filter.Rule(False, "example.org", "/en/1"),
             url_filter.Rule(True, "com", "/fr/"), url_filter.Rule(False, "com", "/de/"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page, by the rules for its host and path or else by how its URL reads."""
    judged = url_filter.judge_urls(read_llm_table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", F.when(F.col("accepted"), "allow").otherwise("block").alias("verdict"), "score")
