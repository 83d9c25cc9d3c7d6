"""Languages of texts, also of texts that change language midway.

A word's script leaves only the languages that use it. Among those, each word
gets a score per language from the letters it is made of, and the Viterbi
algorithm finds the best labelling of the whole text, where each change of
language costs a penalty. A text's language is the one most letters are in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.corpus_tables import gather_table
from vintagekit.llm.text import mix, slices

#: First and last code point of the letters of a script. Other letters share the script 0.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
_MANY = 16  # room for scripts in the tables

UNKNOWN = "und"
#: What a change of language costs, in the units of word scores (natural logarithms).
SWITCH = 12.0
#: A language is a candidate for a script that at least this share of its letters is in.
_LEAST_USE = 0.01
_BUCKETS = 1 << 16  # of hashed letter triples
_LANGUAGE_CELLS = _BUCKETS + 256
_MOST_LANGUAGES = 500
#: All texts of a slice are labelled together, word by word, so few large slices are faster.
_SLICE_BYTES = 1 << 19
#: A text is in no language if its letters are on average this much less likely than the language's
#: own, in natural logarithms, with more leeway for few letters; or if more than half are of other scripts.
_STRANGE, _LEEWAY = 2.5, 12.0


def _letter_table() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its lower case, and 1 + its script if it is a letter, else 0."""
    lower, script = np.arange(0x110000, dtype=np.uint32), np.zeros(0x110000, dtype=np.uint8)
    for first, last in [(0, 0xFFFF), (0x10000, 0x1FFFF), *SCRIPTS["Han"][2:]]:
        for c in range(first, last + 1):
            x = chr(c)
            if x.isalpha():
                script[c] = 1
                if len(y := x.lower()) == 1:
                    lower[c] = ord(y)
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first : last + 1] *= k + 1
    return lower, script


_tables: list[np.ndarray] = []


def letters_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points in lower case, 1 + the script of each letter (0 for others), and where documents begin among them."""
    if not _tables:
        _tables.extend(_letter_table())
    lower, script = _tables
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    return lower[points], script[points], begins


class _Letters:
    """The words of some texts, each a run of letters of one script, and a hash for each letter with its neighbours."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        points, script, self.begins = letters_of(data, offsets)
        edge = np.zeros(len(points) + 1, dtype=bool)
        edge[self.begins] = True
        edge[1:-1] |= script[1:] != script[:-1]
        edge[0] = True
        places = np.flatnonzero(edge)[: -1 if edge[-1] else None]
        places = places[script[places] > 0] if len(points) else places[:0]
        stops = np.flatnonzero(edge)
        self.start, self.end = places, np.append(stops, len(points))[np.searchsorted(stops, places, side="right")]
        self.script = script[places].astype(np.int64) - 1
        self.doc = np.searchsorted(self.begins, places, side="right") - 1
        self.length = self.end - self.start
        inside = np.flatnonzero(script)
        before = np.where(edge[inside], 0, points[inside - 1]).astype(np.uint64)
        after = np.where(edge[inside + 1], 0, np.append(points, 0)[inside + 1]).astype(np.uint64)
        self.triples = (mix(before << np.uint64(42) | points[inside].astype(np.uint64) << np.uint64(21) | after) >> np.uint64(48)).astype(np.int64)
        self.place = np.concatenate([[0], np.cumsum(self.length)])  # of each word among the triples


@dataclass
class LanguageModel:
    """What is learned: per language, how likely each letter triple is, and which scripts it uses."""

    languages: list[str]
    scores: np.ndarray  # bucket, language
    scripts: np.ndarray  # script, language

    def usual(self) -> np.ndarray:
        """The average score of a letter in each language's own texts."""
        return (np.exp(self.scores) * self.scores).sum(axis=0)


def learn_languages(docs: DataFrame, language: str = "lang") -> LanguageModel:
    """Count letter triples of all ``docs`` that have a label. Up to 500 languages; the model's size depends on their number alone."""
    docs = docs.where(F.col(language).isNotNull()).select("text", F.col(language).alias("label"))
    names = sorted(x.label for x in docs.select("label").distinct().limit(_MOST_LANGUAGES + 1).collect())
    if len(names) > _MOST_LANGUAGES:
        raise ValueError(f"more than {_MOST_LANGUAGES} different labels")
    place = {x: k for k, x in enumerate(names)}

    def count(table: np.ndarray, batch: pa.RecordBatch) -> None:
        label = np.array([place[x] for x in batch["label"].to_pylist()])
        for a, _, data, offsets in slices(batch["text"]):
            letters = _Letters(data, offsets)
            own = label[a + letters.doc] * _LANGUAGE_CELLS
            table += np.bincount(np.repeat(own, letters.length) + letters.triples, minlength=len(table))
            np.add.at(table, own + _BUCKETS + letters.script, letters.length)

    if not names:
        return LanguageModel([], np.zeros((_BUCKETS, 0)), np.zeros((_MANY, 0), dtype=bool))
    table = gather_table(docs, count, len(names) * _LANGUAGE_CELLS).reshape(len(names), -1)
    triples, scripts = table[:, :_BUCKETS] + 0.5, table[:, _BUCKETS : _BUCKETS + _MANY]
    scores = np.log(triples / triples.sum(axis=1, keepdims=True))
    return LanguageModel(names, np.ascontiguousarray(scores.T, dtype=np.float32), (scripts >= _LEAST_USE * np.maximum(1, scripts.sum(axis=1, keepdims=True))).T)


def _viterbi(scores: np.ndarray, doc: np.ndarray, docs: int, penalty: float) -> np.ndarray:
    """The best language of each word. All texts advance together, word by word."""
    counts = np.bincount(doc, minlength=docs)
    order = np.argsort(-counts, kind="stable")
    begin = (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    best, states = np.zeros((docs, scores.shape[1]), dtype=np.float64), np.zeros(len(scores), dtype=np.int64)
    steps = []
    for t, n in enumerate(active.tolist()):
        now = best[:n]
        top = now.argmax(axis=1)
        jump = now[np.arange(n), top][:, None] - penalty
        steps.append((top, jump > now))
        best[:n] = np.maximum(now, jump) + scores[begin[:n] + t]
    state = best.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        states[begin[:n] + t] = state[:n]
        top, jumped = steps[t]
        state[:n] = np.where(jumped[np.arange(n), state[:n]], top, state[:n])
    return states


def _label(column: pa.Array, model: LanguageModel, penalty: float) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, list[list[dict]], np.ndarray]]:
    """For runs of texts: first row, row after the last, and each text's language, score, spans, and whether it reads like that language."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    k, typical = len(model.languages), model.usual()
    for a, b, data, offsets in slices(column, _SLICE_BYTES):
        n, letters = b - a, _Letters(data, offsets)
        spans: list[list[dict]] = [[] for _ in range(n)]
        if not k or not len(letters.start):
            yield a, b, names[np.full(n, k)], np.zeros(n), spans, np.zeros(n, dtype=bool)
            continue
        scores = np.add.reduceat(model.scores[letters.triples], letters.place[:-1], axis=0)
        usual = model.scripts[letters.script]
        scores[~usual] = -1e4
        known = usual.any(axis=1)
        scores[~known] = 0  # a script that none of them uses says nothing
        words = _viterbi(scores, letters.doc, n, penalty)
        familiar = np.bincount(letters.doc, weights=letters.length * known, minlength=n)
        short = np.bincount(letters.doc, weights=(letters.length * typical[words] - scores[np.arange(len(words)), words]) * known, minlength=n)
        fits = short <= _STRANGE * familiar + _LEEWAY * np.sqrt(familiar)
        shares = np.bincount(letters.doc * k + words, weights=letters.length, minlength=n * k).reshape(n, k)
        total = shares.sum(axis=1)
        change = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (letters.doc[1:] != letters.doc[:-1])]))
        last, doc = np.append(change[1:], len(words)) - 1, letters.doc[change]
        starts, ends = letters.start[change] - letters.begins[doc], letters.end[last] - letters.begins[doc]
        for d, start, end, word in zip(doc.tolist(), starts.tolist(), ends.tolist(), words[change].tolist(), strict=True):
            spans[d].append({"start": start, "end": end, "language": names[word]})
        yield a, b, names[np.where(total > 0, shares.argmax(axis=1), k)], shares.max(axis=1) / np.maximum(total, 1), spans, fits & (2 * familiar >= total) & (total > 0)


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH) -> DataFrame:
    """Label every text with its language.

    Returns one row per row of ``docs``: doc_id, language, score (share of the
    letters that are in it, 0 to 1) and ``spans``, the stretches in one
    language: start and end (code points, end exclusive) and language. Null
    texts, texts without letters, and all texts if nothing was learned are
    ``und`` with score 0. Of languages with equally many letters the first by
    name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("language", pa.string())]))
        for batch in batches:
            for a, b, languages, scores, spans, _ in _label(batch["text"], shared.value, penalty):
                yield pa.record_batch([batch["doc_id"].slice(a, b - a), pa.array(languages, pa.string()), pa.array(scores), pa.array(spans, kind)], names=["doc_id", "language", "score", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(label, "doc_id bigint, language string, score double, spans array<struct<start:int,end:int,language:string>>")


def keep_identified(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH) -> DataFrame:
    """The rows of ``docs`` whose text reads like some learned language, all columns as they are.

    Null texts and those without letters go, as do texts mostly in scripts that no
    learned language uses, and those whose letters stand in an order that is far
    from usual in any of them. If nothing was learned, nothing is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, *_, fits in _label(batch["text"], shared.value, penalty):
                yield batch.slice(a, b - a).filter(pa.array(fits))

    return docs.mapInArrow(keep, docs.schema)
