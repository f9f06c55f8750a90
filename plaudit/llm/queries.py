"""Jobs over a corpus folder: each reads whole tables, applies one operator and returns its full result."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm import chat, decontamination, language, licenses, manifest, near_duplicates, packing, repeats, search, similar_texts, token_files, urls, whitening
from plaudit.session import fresh_folder, prepare

#: Address rules of the page filter: verdict, and host with path.
URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _hidden() -> F.Column:
    """A fixed quarter of the documents that language models must not learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; `held_out` marks the rest."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(~_hidden()))
    found = language.identify_language(docs.select("doc_id", "text", _hidden().alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector with all others."""
    return search.top_products(_table(spark, folder, "embeddings"), "vec_id % 50 = 0").select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in every document: where the short phrases stand, and all labels found."""
    found = licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    joined = (F.array_join(c, ",").alias(c) for c in ("base_labels", "labels"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", *joined, "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens as pieces placed in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of `docs` in sequences of 2048 tokens; the tokenizer defaults to a file in the folder TOKENIZER_DIR."""
    return packing.pack(packing.cut_into_pieces(docs, tokenizer or _tokenizer()))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, from flat token files that are first written from `documents`."""
    target = fresh_folder(spark, "token-files")
    # The vocabulary has 49,408 ids, which fit 16 bits.
    token_files.write_token_files(_table(spark, folder, "documents"), target, _tokenizer(), dtype="<u2")
    return token_files.document_token_counts(spark, target, dtype="<u2")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations say when they are read back."""
    return chat.read_back(chat.format_conversations(conversations))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark text, and which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, _table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by address rules and otherwise by the words in its address."""
    pages = _table(spark, folder, "pages")
    return urls.filter_urls(pages.select("page_id", "url"), URL_RULES, urls.train(pages)).select("page_id", "host", "path", "rule", "verdict", "score")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 13 words that a document with a smaller id has."""
    found = repeats.cut_repeated_text(_table(spark, folder, "documents").select("doc_id", "text"), single_spaces=True)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles; the first of each group is kept."""
    found = near_duplicates.group_near_duplicates(_table(spark, folder, "documents"), shingle=3, percent=85)
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 16 directions of most variance; a deviation of more than 64 bits is null."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing at least 85 % of their four-word shingles, without a missed link."""
    return similar_texts.join_similar_texts(_table(spark, folder, "documents"), shingle=4, percent=85)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents, by language, and whether copies with a third of the texts in lower case pass it."""
    docs = _table(spark, folder, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    received = F.when(altered, manifest.leaf_digest("doc_id", "source", "lang", "n_chars", lowered))
    return manifest.build_manifest(docs, "doc_id", "lang", ["doc_id", "source", "lang", "n_chars", "text"], received)
