"""One ready-made job per operator over a folder of Parquet tables.

Each takes the session and the folder, applies its operator with production
parameters to the whole ``documents`` or ``embeddings`` table, and returns one
row per document or per neighbour, with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.config import fresh_work_dir
from vintagekit.llm import bpe, credentials, fertility, fill_in_middle, language, mixing, neighbours, ngram_join, privacy, quality, repeats, wavelet, whitening
from vintagekit.llm.corpus_tables import small_batches, work_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near copies: doc_id, n_shingles, component_id."""
    return ngram_join.ngram_components(_documents(spark, folder))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))


def _summary(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of some kinds of span, a digest of those, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    certain = F.filter("spans", lambda x: x["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets and linked credentials: counts and spans per document."""
    return _summary(credentials.find_credentials(_documents(spark, folder)), tuple(credentials.STRONG))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text and decode it again: number of tokens, digests of ids and text."""
    tokens = bpe.encode_and_decode(_documents(spark, folder), default_tokenizer())
    return tokens.select("doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's language with a model learned from three quarters of the labelled documents."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data and words that reveal it: counts and spans per document."""
    return _summary(privacy.find_personal_data(_documents(spark, folder)), privacy.KINDS)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store all texts as token shards and read each document back from them."""
    path = fresh_work_dir(spark, "token-shards")
    wavelet.write_token_shards(_documents(spark, folder), default_tokenizer(), path)
    return wavelet.read_token_shards(spark.read.parquet(path)).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge texts by repetition and by how a tokeniser breaks them up."""
    measured = fertility.judge_texts(work_table(fertility.measure_texts(_documents(spark, folder), default_tokenizer()), "text-measures"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("fits")).alias("kept"), "script", "chars_per_token", "byte_share", "token_entropy")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources to target weights: words taken from each document."""
    mixed = mixing.mix_sources(_documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has: what is left of each document."""
    return repeats.remove_repeats(_documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Project all vectors on their 8 leading components, scaled to variance one: a row per vector and component."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("vec_id", F.col("deviation").try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened", F.get(explained, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def filled_in_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange texts for filling in their middle, and put them together again: cuts, and digests of both texts."""
    made = fill_in_middle.fill_in_middle(_documents(spark, folder))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored_text(), 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text's quality with a model learned from four fifths of the labels."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
