"""Quality of texts as a published tokeniser sees it, beside plain counts.

Ordinary text breaks into tokens of a few characters with much variety. Text
that breaks into very short or very long tokens, into bare bytes, or into the
same few tokens over and over is rejected. What is ordinary depends on the script,
and is learned from the corpus for texts of one language and about one length.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.bpe import Vocabulary
from vintagekit.llm.language import SCRIPTS, letters_of
from vintagekit.llm.text import Words, mix, slices, windows
from vintagekit.llm.wavelet import library_encoder

#: For each script: least and most characters per token, most share of byte tokens,
#: least entropy of the tokens in bits. Vocabularies made from Latin text cut other
#: scripts into short tokens and bytes.
BANDS = {
    "Latin": (1.05, 12.0, 0.4, 3.0),
    "Greek": (0.45, 8.0, 0.9, 2.5),
    "Cyrillic": (0.45, 8.0, 0.9, 2.5),
    "Han": (0.3, 6.0, 1.0, 2.5),
    "Kana": (0.3, 6.0, 1.0, 2.5),
    "Hangul": (0.3, 6.0, 1.0, 2.5),
}
OTHER_BAND = (0.25, 12.0, 1.0, 2.0)
#: With fewer tokens the shares say little, and the bands don't apply.
FEW_TOKENS = 50
#: Different texts of one language, script and length from which their usual range is learned.
MANY_TEXTS = 30
#: Half the usual range in standard deviations, and the least deviation as a share of the median.
WIDTH, LEAST_SPREAD = 4.0, 0.02
_REPEAT = 5
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _per_document(mark: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mark)])[edges])


def _repeated_words(words: Words) -> np.ndarray:
    """For each document, its words inside runs of five that occur there more than once."""
    start = np.flatnonzero(words.room() >= _REPEAT)
    doc = np.searchsorted(words.first, start, side="right") - 1
    runs = mix(windows(words.hashes(), _REPEAT)[start] + mix(doc.astype(np.uint64))) if len(start) else np.zeros(0, dtype=np.uint64)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    again = np.zeros(len(runs), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    cover = np.zeros(len(words.start) + 1, dtype=np.int64)
    cover[start[again]] += 1
    cover[start[again] + _REPEAT] -= 1
    return _per_document(np.cumsum(cover)[:-1] > 0, words.first)


def measure_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Counts and token statistics of every text, one row per row of ``docs``, with its ``lang`` if there is one.

    n_words; word_chars (code points in words); n_symbols (any of ``#*$%&|<>``); n_dup_lines (lines with a word that equal an earlier line);
    n_repeat_words (words in runs of five found more than once); script of most
    letters (null without letters); n_tokens; chars_per_token; byte_share (tokens
    that are no whole characters) and token_entropy in bits. Null and empty texts
    have zeros. Words are runs of anything but ASCII white space.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    names = np.array([None, "other", *SCRIPTS], dtype=object)
    fragments: list[np.ndarray] = []

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(content.value)
        if not fragments:
            fragments.append(np.array([x.decode(errors="ignore").encode() != x for x in Vocabulary(content.value).strings]))
        for batch in batches:
            for a, b, data, offsets in slices(batch["text"]):
                words, n = Words(data, offsets), b - a
                inside = np.zeros(len(data) + 1, dtype=np.int8)
                inside[words.start] += 1
                np.subtract.at(inside, words.end, 1)
                points = (data & 0xC0) != 0x80
                _, script, begins = letters_of(data, offsets)
                scripts = np.bincount(np.repeat(np.arange(n), np.diff(begins)) * len(names) + script, minlength=n * len(names)).reshape(n, -1)
                scripts[:, 0] = 0
                lines, tokens = np.zeros(n, dtype=np.int64), np.zeros((n, 4))
                for i in range(n):
                    text = data[offsets[i] : offsets[i + 1]].tobytes()
                    full = [x for x in text.split(b"\n") if x.strip()]
                    lines[i] = len(full) - len({*full})
                    if text:
                        ids = np.frombuffer(encoder(text.decode()), dtype="<u4")
                        times = np.unique(ids.astype(np.uint16) if len(fragments[0]) <= 1 << 16 else ids, return_counts=True)[1]
                        size = len(ids)
                        tokens[i] = size, (begins[i + 1] - begins[i]) / size, np.count_nonzero(fragments[0][ids]) / size, max(0.0, np.log2(size) - (times * np.log2(times)).sum() / size)
                columns = {
                    "n_words": np.diff(words.first),
                    "word_chars": _per_document(points & (np.cumsum(inside[:-1]) > 0), offsets),
                    "n_symbols": _per_document(_SYMBOL[data], offsets),
                    "n_dup_lines": lines,
                    "n_repeat_words": _repeated_words(words),
                    "script": pa.array(names[scripts.argmax(axis=1)], pa.string()),
                    "n_tokens": tokens[:, 0].astype(np.int64),
                    "chars_per_token": tokens[:, 1],
                    "byte_share": tokens[:, 2],
                    "token_entropy": tokens[:, 3],
                }
                yield pa.record_batch([batch["doc_id"].slice(a, n), batch["lang"].slice(a, n), *map(pa.array, columns.values())], names=["doc_id", "lang", *columns])
        encoder.forget()

    schema = "doc_id bigint, lang string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, script string, n_tokens bigint, chars_per_token double, byte_share double, token_entropy double"
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return docs.select(F.col("doc_id").cast("bigint"), lang.cast("string").alias("lang"), "text").mapInArrow(measure, schema)


def in_band() -> F.Column:
    """Whether a measured text lies in the band of its script. Very short texts do."""

    def inside(band: tuple[float, float, float, float]) -> F.Column:
        low, high, most_bytes, entropy = band
        return F.col("chars_per_token").between(low, high) & (F.col("byte_share") <= most_bytes) & (F.col("token_entropy") >= entropy)

    fits = inside(OTHER_BAND)
    for script, band in BANDS.items():
        fits = F.when(F.col("script") == script, inside(band)).otherwise(fits)
    return (F.col("n_tokens") < FEW_TOKENS) | fits


def judge_texts(measured: DataFrame) -> DataFrame:
    """``measured`` with ``fits``: whether a text lies in the band of its script and in the usual range of texts like it.

    Texts are alike if language, script and the power of two below their number of
    tokens are the same. Their usual range lies around the median of different
    texts, as wide as the middle half of them tells. Where there are few such
    texts, only the band of the script counts. ``measured`` is read twice.
    """
    alike = F.struct(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("script", F.lit("")).alias("script"), F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).alias("length"))
    measured = measured.withColumn("_alike", alike)
    values = ("chars_per_token", "token_entropy")
    # Copies measure the same and count once.
    different = measured.where("n_tokens > 0").select("_alike", "n_tokens", *values).distinct()
    usual = different.groupBy("_alike").agg(F.count("*").alias("_texts"), *(F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(f"_{x}") for x in values))
    usual = usual.where(F.col("_texts") >= MANY_TEXTS)

    def room(x: str) -> Column:
        low, middle, high = (F.col(f"_{x}")[k] for k in range(3))
        return WIDTH * F.greatest((high - low) / 1.349, LEAST_SPREAD * middle)

    near = F.abs(F.col("chars_per_token") - F.col("_chars_per_token")[1]) <= room("chars_per_token")
    varied = F.col("token_entropy") >= F.col("_token_entropy")[1] - room("token_entropy")
    fits = in_band() & F.coalesce(near & varied, F.lit(True))
    return measured.join(F.broadcast(usual), "_alike", "left").select(*(c for c in measured.columns if c != "_alike"), fits.alias("fits"))
