"""From raw documents to packed training sequences.

Every stage is written as Parquet and read again before the next one, so a lost executor or
a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm import decontamination, language, near_duplicates, queries, repeats
from plaudit.session import fresh_folder, prepare


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters or in no known language go."""
    prepare(spark)
    return language.keep_known_languages(docs, language.train(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    prepare(spark)
    return near_duplicates.drop_near_duplicates(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 13 words or more that an earlier one has; n_chars follows the text."""
    prepare(spark)
    cut = repeats.cut_repeated_text(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of whose words less than 5 % repeat benchmark text."""
    prepare(spark)
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in sequences of 2048."""
    prepare(spark)
    return queries.pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmarks", unseen_by_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        target = f"{fresh_folder(spark, 'corpus')}/{name.replace(' ', '-')}.parquet"
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
