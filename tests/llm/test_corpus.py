"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintagekit.llm import bpe, credentials, fertility, language, mixing, neighbours, ngram_join, privacy, repeats, wavelet

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, component_id int, n_words string"
ODD = [None, "", " \n ", "one", "a b c d", "é 日本語 😀", "x" * 30_000, "w " * 3_000, "<|endoftext|> a  b c"]


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ter", "sun", "Vo"]) for _ in range(draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up prose with equal copies, near copies, chains of near copies and shared passages, and odd texts."""
    made = [prose(n, n) for n in (12, 60, 150, 300)]
    made += [made[3], made[3], made[2].upper()]
    words = made[3].split()
    for k in range(12):
        made.append(" ".join([*words[: 20 * k % 290], f"changed{k}", *words[20 * k % 290 + 1 :]]))
    for k in range(1, 6):
        made.append(" ".join([*words[6 * k :], *prose(6 * k, 99).split()]))
    passage = prose(70, 7)
    made += [f"{prose(30 + 5 * k, 50 + k)} {passage} {prose(40, 80 + k)}" for k in range(14)]
    return made + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, None, None if k % 5 == 0 else f"s{k % 3}", 1, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows) -> dict:
    return {r.doc_id: r for r in rows.collect()}


def test_near_copies_are_those_of_brute_force(docs, texts):
    sets = []
    for text in texts:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = by_id(ngram_join.ngram_components(docs))
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(x), group[k]) for k, x in enumerate(sets)}
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_repeated_passages_are_those_of_brute_force(docs, texts):
    first: dict = {}
    words = [WORD.findall(text or "") for text in texts]
    for k, w in enumerate(words):
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), k)
    found = by_id(repeats.remove_repeats(docs))
    for k, w in enumerate(words):
        gone = {i + j for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < k for j in range(50)}
        assert (found[k].n_words, found[k].n_removed) == (len(w), len(gone))
        assert found[k].kept == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert sum(x.after - x.first for x in found[k].removed) == len(gone)


def test_tokens_equal_the_library_and_decode_to_the_text(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    found = by_id(bpe.decode_documents(bpe.encode_documents(docs, TOKENIZER), TOKENIZER))
    for k, text in enumerate(texts):
        assert np.frombuffer(found[k].tokens, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert found[k].text == (text or "")
    assert bpe.encode_and_decode(docs, TOKENIZER).exceptAll(bpe.decode_documents(bpe.encode_documents(docs, TOKENIZER), TOKENIZER)).count() == 0


def test_remembered_pieces_stay_within_their_limit():
    encoder = bpe.PieceEncoder(lambda pieces: [[ord(c) for c in x] for x in pieces])
    for k in range(300):  # texts without spaces are one piece each
        text = chr(0x4E00 + k) * 40_000
        assert encoder(text) == np.full(40_000, 0x4E00 + k, dtype="<u4").tobytes()
        assert encoder.held <= bpe._KEPT_BYTES
    encoder.forget()
    assert encoder.held == 0 and not encoder.inner and not encoder.outer


def test_token_shards_give_every_document_back(spark, docs, texts, tmp_path):
    path = str(tmp_path / "shards")
    wavelet.write_token_shards(docs, TOKENIZER, path)
    tokens, found, start = by_id(bpe.encode_documents(docs, TOKENIZER)), by_id(wavelet.read_token_shards(spark.read.parquet(path))), 0
    for k in range(len(texts)):
        assert bytes(found[k].tokens) == bytes(tokens[k].tokens) + bytes(4)
        assert found[k].start == start
        start += found[k].n_tokens


def test_wavelet_matrix_answers_in_place():
    ids = np.random.default_rng(0).integers(0, 700, 3_000)
    matrix = wavelet.WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all()
    for i in range(0, 3_000, 71):
        token = int(ids[i])
        nth = int((ids[:i] == token).sum())
        assert (matrix.access(i), matrix.rank(token, i), matrix.select(token, nth)) == (token, nth, i)
    with pytest.raises(IndexError):
        matrix.select(5_000, 0)


def test_language_of_whole_and_mixed_texts(spark):
    """Two invented languages with letters of their own."""
    north, south = (lambda n, s, x=x: " ".join("".join(random.Random(s * 999 + k * 7 + j).choice(x) for j in range(3)) for k in range(n)) for x in (["tho", "wer", "ing"], ["que", "llo", "aci"]))
    rows = [(k, (north if k % 2 else south)(30, k), "north" if k % 2 else "south") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 20"))
    found = by_id(language.identify_languages(docs.where("doc_id >= 20"), model))
    assert all(r.language == ("north" if k % 2 else "south") for k, r in found.items())
    mixed = [(0, north(30, 1) + " " + south(20, 2), None), (1, None, None), (2, "12 + 3", None), (3, "", None)]
    mixed = spark.createDataFrame(mixed, docs.schema)
    found = by_id(language.identify_languages(mixed, model))
    assert [x.language for x in found[0].spans] == ["north", "south"]
    assert [found[k].language for k in range(4)] == ["north", "und", "und", "und"]
    assert [r.doc_id for r in language.keep_identified(mixed, model).collect()] == [0]
    # What is strange can be told once enough text was seen.
    model = language.learn_languages(spark.createDataFrame([(k, (north if k % 2 else south)(10_000, k), "ns"[k % 2]) for k in range(4)], docs.schema))
    draw = random.Random(5)
    noise = " ".join("".join(draw.choice("bdfjkmpvxyz") for _ in range(6)) for _ in range(40))
    strange = [(0, noise, None), (1, "текст на другом языке", None), (2, north(40, 7) + " текст", None), (3, "(" + south(60, 8) + ")!", None)]
    assert sorted(r.doc_id for r in language.keep_identified(spark.createDataFrame(strange, docs.schema), model).collect()) == [2, 3]


def test_neighbours_are_exact_on_few_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 12)) * draw.uniform(0.5, 3, size=(300, 1))
    vectors[7] = vectors[8] = vectors[9]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 9 = 0"), k=5, recall=1.0).collect()
    for query in range(0, 300, 9):
        scores = [(-round(float(vectors[query] @ v), 9), k) for k, v in enumerate(vectors) if k != query]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == [k for _, k in sorted(scores)[:5]]
    assert neighbours.nearest(table.limit(0), table).count() == 0


@pytest.mark.parametrize("clusters", [0, 40])
def test_most_neighbours_are_found_among_many_vectors(spark, clusters):
    """Vectors of unequal length, spread evenly or in clusters."""
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(6_000, 64))
    if clusters:
        vectors = draw.normal(size=(clusters, 64))[draw.integers(clusters, size=6_000)] + 0.3 * vectors
    vectors *= draw.uniform(0.5, 1.5, size=(6_000, 1))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found: dict[int, set[int]] = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors[::20] @ vectors.T
    scores[np.arange(300), np.arange(0, 6_000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(found[20 * k] & set(row.tolist())) / 20 for k, row in enumerate(best)]) >= 0.9


def test_addresses_take_time_in_line_with_the_text():
    """The addresses are made up."""
    text = " @a.b" * 400_000 + " x.y@a.b"
    began = time.process_time()
    assert [(a, b) for a, _, b in privacy.entities(text)] == [(len(text) - 7, len(text))]
    assert time.process_time() - began < 20


def test_personal_data_and_words_that_reveal_it(spark):
    """Addresses and numbers here are made up."""
    texts = [f"{prose(8, k)} Zorblax ann.{1}@mail.example.com {prose(8, k + 50)}" for k in range(6)] + [prose(40, k + 200) for k in range(60)]
    texts += ["b.c@d.example.org 256.1.1.1 10.20.30.40, 4111 1111 1111 1111, +1 (555) 010-9999", "@" * 5_000, "7" * 5_000, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(privacy.find_personal_data(docs))
    assert {x.kind for x in found[0].spans} == {"email", "remove"}
    assert [x.kind for x in found[66].spans] == ["email", "ip", "card", "phone"]
    assert not any(found[k].spans for k in (*range(6, 66), 67, 69, 70))
    clean = by_id(privacy.sanitise_documents(docs))
    assert "Zorblax" not in clean[0].text and "[email]" in clean[0].text
    assert clean[66].text == "[email] 256.1.1.1 [ip], [card], [phone]"
    assert clean[10].text == texts[10] and clean[69].text is None


def test_revealing_words_are_found_in_the_whole_text(spark):
    """The name and the address are made up."""
    far = [f"{prose(20, k)} (Zorblax) {prose(20, k + 50)} “Zorblax” ann.1@mail.example.com, Quux {prose(9, k + 90)}" for k in range(6)]
    texts = far + [f"{prose(40, k + 200)} Quux" for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = by_id(privacy.find_personal_data(docs))
    for k in range(6):
        spans = [(x.kind, texts[k][x.start : x.end]) for x in found[k].spans]
        assert [x for x in spans if x[0] != "general"] == [("remove", "Zorblax"), ("remove", "Zorblax"), ("email", "ann.1@mail.example.com")]
        assert ("general", "Quux") not in spans
    assert not any("Zorblax" in x.text for x in privacy.sanitise_documents(docs).collect())


def test_copies_of_a_text_hide_no_revealing_word(spark):
    """The name and the address are made up."""
    texts = [f"{prose(9, k)} Zorblax ann.1@mail.example.com" for k in range(6)] + [prose(20, k + 200) for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:1] * 100)), "doc_id bigint, text string")
    found = by_id(privacy.find_personal_data(docs))
    for k in (*range(6), 306, 405):
        assert any(x.kind == "remove" and x.end - x.start == len("Zorblax") for x in found[k].spans)


def test_rare_words_reveal_an_entity_of_a_single_text(spark):
    """The name and the address are made up."""
    texts = ["the house Zorblax stands near the river ann.1@mail.example.com"] + [f"the house {k} stands near the river" for k in range(300)]
    found = by_id(privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [(x.kind, texts[0][x.start : x.end]) for x in found[0].spans] == [("general", "Zorblax"), ("email", "ann.1@mail.example.com")]
    assert not any(found[k].spans for k in range(1, 301))


def test_weak_credentials_need_their_complements(spark):
    """All keys and passwords here are made up."""
    opaque = "q7Rt2LmX9vBz4KpW8sNd"
    texts = ["password = 'abcdefgh12'; token: short", f"user_name: someone secret part {opaque}", f"only {opaque} here", f"user_name: someone {'far ' * 100}{opaque}", "AKIA" + "A1" * 8 + " " + "0f" * 20, None, "", "token=token:abcdefgh1"]
    found = by_id(credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    kinds = {k: [x.kind for x in r.spans] for k, r in found.items()}
    assert kinds == {0: ["assign"], 1: ["identifier", "opaque"], 2: [], 3: [], 4: ["access", "hex"], 5: [], 6: [], 7: []}
    assert texts[1][found[1].spans[1].start : found[1].spans[1].end] == opaque


def test_mix_meets_its_targets(spark, docs):
    rows = [(k, prose(5 + k % 40, k), f"s{k % 4}" if k % 7 else None) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.sum("size").alias("size"), F.max("copies").alias("most")).collect()
    assert abs(sum(r.target for r in mixed) - sum(r["size"] for r in mixed)) < 1e-6
    assert all(abs(r.taken - r.target) <= 5 and r.target <= 3 * r["size"] and r.most <= 3 for r in mixed)
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    assert out.count() == mixing.mix_sources(docs).agg(F.sum("copies")).head()[0]


def test_counts_of_text_quality(docs, texts):
    found = by_id(fertility.measure_texts(docs, TOKENIZER).withColumn("fits", fertility.in_band()))
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        places: dict = {}
        for i in range(len(words) - 4):
            places.setdefault(tuple(words[i : i + 5]), []).append(i)
        repeated = {i + j for x in places.values() if len(x) > 1 for i in x for j in range(5)}
        assert (found[k].n_words, found[k].word_chars, found[k].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert found[3].fits and not found[texts.index("x" * 30_000)].fits


def test_texts_unlike_others_of_their_language_do_not_fit(spark):
    """The text full of signs is corrupted on purpose."""
    texts = [prose(100, k) for k in range(200)]
    texts.append(" ".join(f"{w}{'%&$#'[k % 4] * 3}" for k, w in enumerate(prose(60, 999).split())))
    docs = spark.createDataFrame([(k, x, "xx") for k, x in enumerate(texts)], "doc_id bigint, text string, lang string")
    found = by_id(fertility.judge_texts(fertility.measure_texts(docs, TOKENIZER)))
    assert not found[200].fits and sum(found[k].fits for k in range(200)) >= 198


def test_empty_tables_give_empty_results(spark, empty, tmp_path):
    model = language.learn_languages(empty)
    for result in (
        ngram_join.ngram_components(empty), repeats.remove_repeats(empty), bpe.encode_documents(empty, TOKENIZER), language.identify_languages(empty, model),
        privacy.sanitise_documents(empty), credentials.find_credentials(empty), mixing.mixed_documents(empty), mixing.mix_sources(empty), fertility.measure_texts(empty, TOKENIZER),
    ):
        assert result.count() == 0


def test_rows_without_id_are_kept_and_clash_with_nothing(spark):
    text = prose(80, 1)
    docs = spark.createDataFrame([(None, text, None, None, 1, "a"), (None, text, None, None, 1, "a"), (4, text, None, None, 1, "b"), (4, text, None, None, 1, "b")], SCHEMA)
    groups = sorted(str(r.component_id) for r in ngram_join.ngram_components(docs).collect())
    assert groups == ["4", "4", "None", "None"]
    assert ngram_join.keep_one_of_each(docs).count() == 4
    assert {r.n_removed for r in repeats.remove_repeats(docs).collect()} == {0}
    assert privacy.sanitise_documents(docs).count() == 4
