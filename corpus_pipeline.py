"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents that the stage before left, and the
folder of the input tables. ``run`` writes what a stage returns as Parquet and
gives it to the next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm import bpe, language, mixing, ngram_join, privacy
from vintagekit.llm.corpus_tables import small_batches, work_table
from vintagekit.llm.queries import default_tokenizer


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is in some language; null texts and those without letters go."""
    small_batches(spark)
    return language.keep_identified(docs, language.learn_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word runs agree to 80 % or more."""
    small_batches(spark)
    return ngram_join.keep_one_of_each(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take personal data, and words that reveal it, out of the texts."""
    small_batches(spark)
    return privacy.sanitise_documents(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take as much from each source as its weight asks for; a document can occur up to three times."""
    return mixing.mixed_documents(docs)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    small_batches(spark)
    tokens = bpe.encode_and_decode(docs, default_tokenizer())
    return tokens.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("bigint"))


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("personal data", remove_personal_data),
    ("source mix", mix_to_weights),
    ("tokens", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` table in ``sf_dir`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
