"""From raw documents to tokenised training text, in stages that each write a table.

Every stage takes ``(spark, docs, data_dir)``, reads all that its predecessor
kept and returns a DataFrame; all but the last return the columns of ``docs``.
A lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalist.llm import bpe_codec, decontamination, language_crf, quality_gam, shingle_join
from loyalist.llm.text_batches import bound_batches
from loyalist.sources.tables import read_table, workspace, write_version

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose words agree on no language."""
    bound_batches(spark)
    model = language_crf.learn(docs)
    found = docs.withColumn("_language", language_crf.identify(spark, model, F.col("text")))
    return found.where(F.col("_language.score") >= LEAST_LANGUAGE_SCORE).drop("_language")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely of low quality than not."""
    bound_batches(spark)
    measured = docs.withColumn("_measures", quality_gam.measured(F.col("text")))
    model = quality_gam.learn(measured.select("doc_id", F.col("_measures").alias("measures")), read_table(spark, data_dir, "labels"))
    scored = measured.withColumn("_score", quality_gam.scored(spark, model, F.col("_measures")))
    return scored.where("_score >= 0.5").drop("_score", "_measures")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, also where ids are null or repeated."""
    bound_batches(spark)
    return shingle_join.one_of_similar(spark, docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def add_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` under the vocabulary in the folder that TOKENIZER_DIR names."""
    bound_batches(spark)
    vocabulary = bpe_codec.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe_codec.VOCABULARY_FILE))
    return docs.withColumn("token_ids", bpe_codec.encode(spark, F.col("text"), vocabulary))


STAGES = [
    ("language", keep_known_language),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_text),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_version(stage(spark, docs, data_dir), workspace(spark), f"corpus_{name}"))
    return docs
