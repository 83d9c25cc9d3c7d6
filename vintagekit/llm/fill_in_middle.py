"""Texts rearranged for training a model to fill in their middle.

A text is cut twice between units, a run of letters or any other single
character, and its three parts are put in another order behind marks. Characters
fall into three classes: a letter inside a run, the first letter of a run, and
any other. A wavelet matrix over the classes of many texts counts each class up
to any place; the last two counts together tell how many units begin before it,
and halving on that number finds both cuts of all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.text import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
INSIDE, FIRST, OTHER = range(3)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class ClassRanks:
    """A wavelet matrix over small classes: how often one occurs before many places at once."""

    def __init__(self, classes: np.ndarray, planes: int = 2):
        self.planes = []
        for k in reversed(range(planes)):
            bits = (classes >> k & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            words = np.zeros(len(packed) // 8 + 1, dtype="<u8")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.planes.append((words, before, len(bits) - int(np.count_nonzero(bits))))
            classes = np.concatenate([classes[~bits], classes[bits]])

    def rank(self, kind: int, end: np.ndarray) -> np.ndarray:
        """For each place in ``end``, how many of the characters before it are of this class."""
        first = np.zeros(1, dtype=np.int64)
        for k, (words, before, zeros) in enumerate(self.planes):
            one_first, one_end = (before[x >> 6] + np.bitwise_count(words[x >> 6] & (np.uint64(1) << (x & 63).astype(np.uint64)) - np.uint64(1)) for x in (first, end))
            if kind >> (len(self.planes) - 1 - k) & 1:
                first, end = zeros + one_first, zeros + one_end
            else:
                first, end = first - one_first, end - one_end
        return end - first


class Units:
    """The units of some texts, given as UTF-8 bytes behind each other; ``first[i]:first[i + 1]`` are the characters of text ``i``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.at = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        self.first = np.searchsorted(self.at, offsets)
        letter = _LETTER[data[self.at[:-1]]]
        follows = np.zeros(len(letter), dtype=bool)
        follows[1:] = letter[:-1]
        follows[self.first[self.first < len(letter)]] = False
        self.ranks = ClassRanks(np.where(letter, np.where(follows, INSIDE, FIRST), OTHER).astype(np.uint8))
        self.before = self.begun(self.first)
        self.count = np.diff(self.before)

    def begun(self, place: np.ndarray) -> np.ndarray:
        """Units that begin before each character."""
        return self.ranks.rank(FIRST, place) + self.ranks.rank(OTHER, place)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """The place behind the first ``units[i]`` units of each text: the last one that no further unit begins before."""
        low, high = self.first[:-1].copy(), self.first[1:].copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.begun(middle) - self.before[:-1] <= units
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2**32 per document, from a hash of the seed and its doc_id."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, share: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearrange ``share`` % of the texts: doc_id, n, form, prefix_chars, middle_chars, output.

    ``n`` is the number of units. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix first, for ``suffix_first`` % of those rearranged) or
    ``plain``: texts that are left as they are, among them empty ones and those
    that contain a mark; their cuts are null. Null counts as empty text. One row
    per row of ``docs``; the same doc_id draws the same numbers in every run.
    """
    first, second, whether, order = _draws(seed)
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.rlike("<[PSM]>") | (whether % 100 >= share)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in slices(batch["text"]):
                part = batch.slice(a, b - a)
                units, forms = Units(data, offsets), part["form"].to_pylist()
                drawn = [part[c].to_numpy() % (units.count + 1) for c in ("first", "second")]
                cuts = [units.cut(f(*drawn)) for f in (np.minimum, np.maximum)]
                outputs, raw = [], data.tobytes()
                for kind, begin, x, y, end in zip(forms, offsets[:-1].tolist(), units.at[cuts[0]].tolist(), units.at[cuts[1]].tolist(), offsets[1:].tolist(), strict=True):
                    prefix, middle, suffix = PREFIX.encode() + raw[begin:x], MIDDLE.encode() + raw[x:y], SUFFIX.encode() + raw[y:end]
                    outputs.append(raw[begin:end] if kind == "plain" else prefix + suffix + middle if kind == "psm" else suffix + prefix + middle)
                left = np.array([x == "plain" for x in forms])
                sizes = [pa.array(x, pa.int64(), mask=left) for x in (cuts[0] - units.first[:-1], cuts[1] - cuts[0])]
                yield pa.record_batch([part["doc_id"], pa.array(units.count), part["form"], *sizes, pa.array(outputs, pa.binary()).cast(pa.string())], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), first.alias("first"), second.alias("second"), form.alias("form"))
    return rows.mapInArrow(rearrange, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored_text() -> Column:
    """The text that ``output`` was made of, from ``output`` and ``form`` alone."""
    between = lambda a, b: F.substring_index(F.substring_index("output", a, -1), b, 1)
    behind = F.substring_index("output", MIDDLE, -1)
    psm = F.concat(between(PREFIX, SUFFIX), behind, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), behind, between(SUFFIX, PREFIX))
    return F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("output"))
