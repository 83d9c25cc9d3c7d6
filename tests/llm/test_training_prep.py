"""Whitening, fill-in-middle and quality votes against brute force and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from vintagekit.llm import fill_in_middle, quality, queries, whitening

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def test_leading_components_are_those_of_a_dense_solver():
    draw = np.random.default_rng(3)
    for size in (1, 2, 3, 9, 50):
        a = draw.standard_normal((size, size))
        a = a @ a.T
        values, vectors = whitening.leading_components(a, min(8, size))
        np.testing.assert_allclose(values, np.linalg.eigvalsh(a)[::-1][:8], rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(a @ vectors, vectors * values, atol=1e-11 * values[0])


def test_components_of_equal_eigenvalues_stay_orthogonal():
    turn, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((30, 30)))
    values, vectors = whitening.leading_components((turn * np.array([5.0] * 5 + [1.0] * 25)) @ turn.T, 8)
    np.testing.assert_allclose(values, [5] * 5 + [1] * 3)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(8), atol=1e-13)


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, key string, whitened int")


def test_whitened_vectors_equal_a_direct_calculation(spark, tmp_path):
    draw = np.random.default_rng(5)
    made = (draw.standard_normal((300, 12)) * np.linspace(1, 0.1, 12)).astype(np.float32)
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 11, [1e30] * 12]
    rows = [(k, x.tolist(), "x", 1) for k, x in enumerate(made)] + [(7, made[7].tolist(), None, None)]
    rows += [(900 + k, x, "x", 1) for k, x in enumerate(odd)]
    _vectors(spark, rows).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.whitened_vectors(spark, str(tmp_path)).toPandas()

    x = np.floor(1024 * made[[*range(300), 7]].astype(float)).astype(int) + 100_000
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(found) == 8 * 301 and set(found.n) == {301} and found.identity_error.max() < 1e-9
    assert dict(zip(found.vec_id, found.deviation, strict=True)) == dict(zip([*range(300), 7], deviation.tolist(), strict=True))
    for k in range(1, 9):
        part = found[found.component == k].drop_duplicates("vec_id").sort_values("vec_id")
        expected = centred[:300] @ axes[:, -k] / np.sqrt(values[-k])
        got = part.whitened.to_numpy()
        np.testing.assert_allclose(got, expected * np.sign(expected[0] * got[0]), atol=1e-8)
        np.testing.assert_allclose(part.explained, values[-k] / values.sum())


def test_whitening_of_empty_equal_and_enormous_vectors(spark):
    assert whitening.fit_whitening(_vectors(spark, [])) is None
    assert whitening.fit_whitening(_vectors(spark, [(1, None, "", 0), (2, [None], "", 0)])) is None
    equal = _vectors(spark, [(k, [0.5, 0.25], "", 0) for k in range(3)])
    assert [(r.deviation, r.whitened) for r in whitening.whiten(equal, whitening.fit_whitening(equal)).collect()] == [(0, [])] * 3
    large = _vectors(spark, [(k, [1e12 * k, -3.0], "", 0) for k in range(5)])
    found = {r.vec_id: r.deviation for r in whitening.whiten(large, whitening.fit_whitening(large)).collect()}
    x = [[int(1024 * float(np.float32(1e12 * k))) + 100_000, -3072 + 100_000] for k in range(5)]
    sums = [sum(v) for v in zip(*x, strict=True)]
    assert found == {k: sum((5 * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for k, v in enumerate(x)}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    made = ["".join(draw.choice(["ab", "Z", " ", "é", "😀", "7", "\n", ".", "<", "M>"]) for _ in range(draw.randint(1, 60))) for _ in range(300)]
    return [*made, None, "", "a", "7", "é", "a <P> b", "<M>", "word " * 30_000, "x" * 70_000, "日本語" * 2_000]


def test_middles_are_cut_as_by_hand_and_texts_restored(spark, texts, tmp_path):
    docs = spark.createDataFrame([(k, x, "n", "out") for k, x in enumerate(texts)], "doc_id bigint, text string, n string, output string")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in queries.filled_in_middles(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        text, row = text or "", found[k]
        units = UNIT.findall(text)
        digest = hashlib.sha256(f"1:{k}".encode()).hexdigest()
        h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
        x, y = sorted(v % (len(units) + 1) for v in h[:2])
        a, b, c = ("".join(v) for v in (units[:x], units[x:y], units[y:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = ("spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}")
        else:
            expected = ("psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}")
        sha = [hashlib.sha256(v.encode()).hexdigest() for v in (expected[3], text)]
        assert tuple(row)[1:] == (len(units), *expected[:3], *sha)
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}


def test_class_ranks_are_counts(texts):
    classes = np.random.default_rng(7).integers(0, 3, 1_000).astype(np.uint8)
    ranks, ends = fill_in_middle.ClassRanks(classes), np.arange(1_001)
    for kind in range(3):
        assert (ranks.rank(kind, ends) == np.concatenate([[0], np.cumsum(classes == kind)])).all()


def test_no_documents_have_no_middles_and_no_scores(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert fill_in_middle.fill_in_middle(docs).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert quality.score_quality(docs, quality.learn_quality(docs, labels)).count() == 0


def _prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ter", "sun", "vo"]) for _ in range(draw.randint(1, 4))) for _ in range(words)) + "."


def test_held_out_quality_is_told(spark, tmp_path):
    """Made-up prose against the same prose shouted, with symbols, or repeating one word."""
    draw, rows = random.Random(8), []
    for k in range(400):
        text = _prose(draw, draw.randint(8, 200))
        junk = [text, text, text, text.upper().replace(" ", "!! "), text.replace(" ", "%%% "), text + " " + "sun " * 90][k % 6]
        rows.append((k, junk, int(k % 6 < 3), "clash"))
    rows += [(1_000, None, None, None), (1_001, "", None, None), (1_002, "日本語" * 900, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, score string").repartition(4)
    docs.drop("quality").write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    found = {r.doc_id: r for r in queries.quality_scores(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    held = [k for k in range(400) if zlib.crc32(str(k).encode()) % 5 == 0]
    assert sorted(k for k, r in found.items() if r.held_out and k < 400) == held
    assert np.mean([found[k].predicted == (k % 6 < 3) for k in held]) > 0.95
    # Without labels nothing is told.
    unknown = quality.learn_quality(docs, docs.select("doc_id", "quality").where("false"))
    assert {r.score for r in quality.score_quality(docs, unknown).collect()} == {0.5}
