"""Personal data in texts, and the words that give it away.

Patterns find e-mail and network addresses, card and telephone numbers. Other
words of a text can reveal such an entity even when it is gone. How much a word
reveals is estimated from the corpus: an entity e that n of N texts hold carries
log2(N / n) bits, and a word t reveals all of them but for log2 P(e | t). So even
an entity of a single text is revealed by the words that hardly any other text has.
Words that reveal more than a threshold are generalised or removed wherever they
stand in the texts that hold the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.llm.corpus_tables import Sieve, work_table
from vintagekit.llm.text import Words, signed, slices

KINDS = ("email", "ip", "card", "phone")
#: Texts by which the count of a word and an entity together is lowered, as one meeting may be chance.
CHANCE = 0.5
#: Shares of an entity's information from which a word is generalised or removed.
GENERALISE, REMOVE = 0.85, 0.95

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_BARE = np.array([c if c > 127 or chr(c).isalnum() else 0x20 for c in range(256)], dtype=np.uint8)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. From each @ the name before it is walked back, so no character is looked at twice."""
    done = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            yield start, found.end()
            done = found.end()


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """Start, place among ``KINDS`` and end of each entity, in this order. Those of one kind never overlap."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m.groups())]
    for m in _CARD.finditer(text):
        digits = re.sub(r"[\x20-]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return sorted(found)


def _hash(words: list[str]) -> np.ndarray:
    """The same hashes that ``Words`` gives these words in lower case."""
    data = [w.encode() for w in words]
    return signed(Words(np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum([0, *map(len, data)]), lower=True).hashes())


def _bare_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words without punctuation, so that a name is the same word wherever it stands in a sentence."""
    bare = _BARE[data]
    lead, second = data[:-2], data[1:-1]
    signs = np.flatnonzero((lead == 0xE2) & (second | 1 == 0x81) | (lead == 0xE3) & (second == 0x80))
    for k in range(3):
        bare[signs + k] = 0x20
    signs = np.flatnonzero(data[:-1] == 0xC2)
    bare[signs] = bare[signs + 1] = 0x20
    return Words(bare, offsets, lower=True)


def _terms(data: np.ndarray, offsets: np.ndarray, sieve: Sieve | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each different word of each text (as a hash), and the text's place; with a sieve only words that pass it."""
    words = _bare_words(data, offsets)
    hashes, doc = signed(words.hashes()), np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    if sieve:
        some = sieve.may_hold(hashes)
        hashes, doc = hashes[some], doc[some]
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], doc[new]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    for batch in batches:
        for a, b, data, offsets in slices(batch["text"]):
            # Every entity holds a digit or an @; most texts have neither.
            marks = np.concatenate([[0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))])
            texts, spans, names = ([None] * (b - a) for _ in range(3))
            for i in np.flatnonzero(np.diff(marks[offsets])).tolist():
                text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
                if found := entities(text):
                    texts[i] = text
                    spans[i] = [{"start": x, "kind": k, "end": y} for x, k, y in found]
                    names[i] = np.unique(_hash(["".join(text[x:y].split()) for x, _, y in found]))
            columns = [pa.array(texts, pa.string()), pa.array(spans, spans_type), pa.array(names, pa.list_(pa.int64()))]
            yield pa.record_batch([batch["doc_id"].slice(a, b - a), batch["text_key"].slice(a, b - a), *columns], names=["doc_id", "text_key", "text", "spans", "entities"])


def _words_of(holders: DataFrame, common: dict[int, int] | None = None) -> DataFrame:
    """Each different word of each text: text_key, term. Without the ``common`` words that more texts hold than the text's ``limit``."""
    known = np.array(sorted((common or {}).items()), dtype=np.int64).reshape(-1, 2)
    shared = holders.sparkSession.sparkContext.broadcast(np.vstack([known, [[np.iinfo(np.int64).max, 0]]]))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, texts = shared.value.T
        for batch in batches:
            limit = batch["limit"].to_numpy()
            for a, b, data, offsets in slices(batch["text"]):
                terms, doc = _terms(data, offsets)
                at = np.searchsorted(known, terms)
                rare = (known[at] != terms) | (texts[at] <= limit[a:b][doc])
                terms, doc = terms[rare], doc[rare]
                yield pa.record_batch([batch["text_key"].slice(a, b - a).take(pa.array(doc)), pa.array(terms)], names=["text_key", "term"])

    return holders.select("text_key", "text", "limit").mapInArrow(split, "text_key bigint, term bigint")


def _different_texts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """One row of ``docs`` for each different text. Only texts that may occur again are compared."""
    repeated = found.groupBy("text_key").count().where("count > 1").select("text_key")
    sieve = docs.sparkSession.sparkContext.broadcast(Sieve(repeated))

    def part(again: bool) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(sieve.value.may_hold(batch["text_key"].to_numpy()) == again))

        return docs.select("text_key", "text").mapInArrow(keep, "text_key bigint, text string")

    return part(False).unionByName(part(True).dropDuplicates(["text_key"]))


def _frequencies(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Number of texts that hold each of the ``terms``, and some others."""
    sieve = docs.sparkSession.sparkContext.broadcast(Sieve(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch["text"]):
                terms, counts = np.unique(_terms(data, offsets, sieve.value)[0], return_counts=True)
                yield pa.record_batch([pa.array(terms), pa.array(counts.astype(np.int64))], names=["term", "texts"])

    return docs.select("text").mapInArrow(count, "term bigint, texts bigint").groupBy("term").agg(F.sum("texts").alias("texts"))


def _entity_groups(found: DataFrame) -> DataFrame:
    """The entities of each text: text_key, group, holding (number of texts).

    What a word reveals depends only on the texts that hold the entity, so
    entities of the same texts are one group.
    """
    held = found.select("text_key", F.explode("entities").alias("entity")).distinct()
    same = held.groupBy("entity").agg(F.count("*").alias("holding"), F.bit_xor("text_key").alias("group"))
    return held.join(same, "entity").select("text_key", "group", "holding").distinct()


def _revealing_words(texts: DataFrame, holders: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """For each text that holds entities, the words (as hashes) that reveal one of them: text_key, ``terms``.

    ``texts`` are all ``total`` different texts, ``holders`` those with entities.
    ``revealed`` is the share of an entity's information that the word gives away;
    only words above ``GENERALISE`` are returned.
    """
    frequencies = work_table(_frequencies(texts, _words_of(holders).select("term")), "word-frequencies")
    # At most a thousand times as many words as a text has on average, however many texts there are.
    common = {x.term: x.texts for x in frequencies.where(F.col("texts") > max(10, total / 1000)).collect()}

    def revealed(together: Column) -> Column:
        bits = F.log2(F.greatest(F.lit(2.0), F.lit(float(total)) / F.col("holding")))
        return 1 + F.log2((together - CHANCE) / F.col("texts")) / bits

    pairs = _words_of(holders, common).join(frequencies, "term").join(groups, "text_key")
    # Most words are too common to reveal the entity even if all its texts held them.
    pairs = pairs.where(revealed(F.least("holding", "texts")) >= GENERALISE)
    pairs = pairs.withColumn("together", F.count("*").over(Window.partitionBy("group", "holding", "term")))
    pairs = pairs.withColumn("revealed", revealed(F.col("together"))).where(F.col("revealed") >= GENERALISE)
    return pairs.groupBy("text_key").agg(F.collect_list(F.struct("term", "revealed")).alias("terms"))


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All spans of texts: their entities, and every revealing word outside of those."""
    names = (*KINDS, "general", "remove")
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for a, b, data, offsets in slices(batch["text"]):
            words, out = _bare_words(data, offsets), []
            hashes, points = signed(words.hashes()), np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            for i in range(b - a):
                spans = [(x["start"], x["kind"], x["end"]) for x in batch["spans"][a + i].as_py()]
                share: dict[int, float] = {}
                for x in batch["terms"][a + i].as_py() or ():
                    share[x["term"]] = max(x["revealed"], share.get(x["term"], 0.0))
                if share:
                    own = slice(words.first[i], words.first[i + 1])
                    at = words.first[i] + np.flatnonzero(np.isin(hashes[own], np.array(list(share))))
                    starts, ends = (points[x[at]] - points[offsets[i]] for x in (words.start, words.end))
                    covered = np.zeros(points[offsets[i + 1]] - points[offsets[i]] + 1, dtype=np.int64)
                    for x, _, y in spans:
                        covered[x + 1 : y + 1] = 1
                    covered = np.cumsum(covered)
                    free = covered[starts] == covered[ends]
                    spans += [(x, len(KINDS) + (share[h] >= REMOVE), y) for x, y, h in zip(starts[free].tolist(), ends[free].tolist(), hashes[at][free].tolist(), strict=True)]
                out.append([{"kind": names[k], "start": x, "end": y} for x, k, y in sorted(spans)])
            yield pa.record_batch([batch["text_key"].slice(a, b - a), pa.array(out, spans_type)], names=["text_key", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data, and of words that reveal it, in every text.

    Returns one row per row of ``docs``: doc_id, text_key (a hash of the text)
    and ``spans``: kind, start and end (code points, end exclusive), by start,
    then kind. Kinds are email, ip, card and phone, and after them ``general``
    and ``remove`` for words that reveal an entity of the text. Null and empty
    texts have no spans. Equal texts have equal spans.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_key"))
    found = docs.mapInArrow(_scan, "doc_id bigint, text_key bigint, text string, spans array<struct<start:bigint,kind:int,end:bigint>>, entities array<bigint>")
    found = work_table(found, "personal-data")
    groups = work_table(_entity_groups(found), "personal-data-groups")
    total = found.select("text_key").distinct().count()
    # A word that more texts hold reveals none of a text's entities.
    limit = F.max(F.col("holding") * F.pow(F.greatest(F.lit(2.0), F.lit(float(total)) / F.col("holding")), F.lit(1 - GENERALISE)))
    holders = found.where("text is not null").select("text_key", "text", "spans").dropDuplicates(["text_key"])
    holders = work_table(holders.join(groups.groupBy("text_key").agg(limit.alias("limit")), "text_key"), "texts-with-personal-data")
    words = _revealing_words(_different_texts(docs, found), holders, groups, total)
    marked = holders.select("text_key", "text", "spans").join(words, "text_key", "left")
    kinds = "array<struct<kind:string,start:bigint,end:bigint>>"
    marked = marked.mapInArrow(_mark, f"text_key bigint, spans {kinds}")
    return found.select("doc_id", "text_key").join(marked, "text_key", "left").select("doc_id", "text_key", F.coalesce("spans", F.array().cast(kinds)).alias("spans"))


def _rewrite(text: str, spans: list[dict]) -> str:
    """Entities become the name of their kind in brackets, revealing words a general one or nothing."""
    out, done = [], 0
    for span in spans:
        a, b = max(done, span["start"]), span["end"]
        if b <= done:
            continue
        out.append(text[done:a])
        if span["kind"] == "general":
            out.append("[number]" if text[a:b].strip(".,;:").isdigit() else "[name]" if text[a].isupper() else "[word]")
        elif span["kind"] != "remove" and a == span["start"]:
            out.append(f"[{span['kind']}]")
        done = b
    return "".join([*out, text[done:]])


def sanitise_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing words taken out of ``text``; all rows and other columns stay as they are."""
    spans = find_personal_data(docs).where(F.size("spans") > 0).groupBy("text_key").agg(F.first("spans").alias("_spans")).withColumnRenamed("text_key", "_text_key")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index("text")
            texts = [t.as_py() if not s.is_valid or not t.is_valid else _rewrite(t.as_py(), s.as_py()) for t, s in zip(batch["text"], batch["_spans"], strict=True)]
            columns = [pa.array(texts, batch.schema.types[at]) if k == at else x for k, x in enumerate(batch.columns[:-1])]
            yield pa.record_batch(columns, names=batch.schema.names[:-1])

    joined = docs.join(spans, F.xxhash64(docs["text"]) == spans["_text_key"], "left").select(*(docs[c] for c in docs.columns), "_spans")
    return joined.mapInArrow(rewrite, docs.schema)
