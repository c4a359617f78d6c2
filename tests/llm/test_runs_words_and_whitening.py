"""Runs of repeated words, word-by-word encoding and whitening against brute force, on rows made up for the tests."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerlens.llm import embedding_whitening, word_encoding
from ledgerlens.llm.periodic_runs import periodic_runs, runs_of


def runs_by_brute_force(words, shortest, repeats):
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[q:])) for q in range(1, period))
            if end > start and len(stretch) >= max(shortest, repeats * period) and not smaller:
                found.append((start, len(stretch), period))
            start = end + 1
    return sorted(found)


def sequences(count):
    draw = np.random.default_rng(8)
    for _ in range(count):
        words = draw.integers(0, draw.integers(1, 5), int(draw.integers(1, 70))).tolist()
        first = int(draw.integers(0, len(words)))
        period = 1 + int(draw.integers(0, 1 + (len(words) - first) // 3))
        yield words
        yield [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]


@pytest.mark.parametrize("shortest, repeats", [(3, 3), (7, 3), (9, 4)])
def test_runs_are_those_of_brute_force(shortest, repeats):
    for words in sequences(300):
        assert runs_of(words, shortest, repeats) == runs_by_brute_force(words, shortest, repeats)


def test_runs_of_documents(spark):
    rows = [(i, " \t"[i % 2].join(f"w{w}" for w in words)) for i, words in enumerate(sequences(60))]
    rows += [(None, None), (-1, ""), (-2, " \n "), (-3, "loop " * 500), (-3, "loop " * 500), (-4, "Loop loop " * 12)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, runs string")
    found = {}
    for row in periodic_runs(docs, 9, 3).collect():
        found.setdefault(row["doc_id"], []).append(([tuple(r) for r in row["runs"]], row["collapsed"]))
    assert sum(map(len, found.values())) == len(rows)
    for key, text in rows:
        words = (text or "").split()
        runs = runs_by_brute_force(words, 9, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (runs, " ".join(w for i, w in enumerate(words) if i not in gone)) in found[key]


def test_runs_of_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def ranks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return path, tiktoken.Encoding("whole", pat_str=word_encoding.SPLIT, mergeable_ranks=table, special_tokens={})


def test_word_ids_are_those_of_whole_texts(spark, monkeypatch):
    texts = [None, "", " ", "it's  a\n\n text ", "<|endoftext|>", "é世界 　12a " * 40, "a" * 5000, "word " * 3000, "x1" * 900, "again", "again"]
    docs = spark.createDataFrame([(i if i < 10 else 9, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, words string, block int").repartition(3)
    monkeypatch.setattr(word_encoding, "LONG_TEXT", 100)
    path, whole = ranks()
    encoded = word_encoding.with_word_ids(docs, path)
    found = word_encoding.with_decoded_bytes(encoded.withColumn("decoded", F.lit("old")), path).collect()
    found += word_encoding.with_word_ids(docs, path, decode=True).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == whole.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()


def test_unknown_ids_and_empty_tables(spark):
    path, _ = ranks()
    rows = spark.createDataFrame([([0, -5, 99999999],), (None,), ([],)], "token_ids array<int>")
    assert sorted(bytes(r["decoded"]) for r in word_encoding.with_decoded_bytes(rows, path).collect()) == [b"", b"", b"!"]
    assert word_encoding.with_word_ids(spark.createDataFrame([], "doc_id bigint, text string"), path).count() == 0


def test_whitening_matches_a_full_decomposition(spark):
    draw = np.random.default_rng(2)
    rows = np.floor(draw.standard_normal((400, 12)) * draw.uniform(20, 60, 12)).astype(int)
    table = [(i, v.tolist(), 1) for i, v in enumerate(rows)] + [(500, rows[0].tolist(), 1), (501, None, 1), (502, [1, None], 1)]
    vectors = spark.createDataFrame(table, "vec_id bigint, vector array<bigint>, n int").repartition(5)
    model = embedding_whitening.fit_whitening(vectors, 3)
    fit = np.unique(rows, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1][:3], axes[:, ::-1][:, :3]
    axes = axes * np.sign((axes * model.components).sum(axis=0))
    assert model.count == len(fit) and np.allclose(model.values, values, rtol=1e-13)
    assert np.allclose(model.components, axes, atol=1e-12) and model.identity_error < 1e-12
    found = embedding_whitening.whitened(vectors, model).collect()
    assert len(found) == 3 * 401
    for row in found:
        x = rows[row["vec_id"] % 500]
        assert row["deviation"] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum()
        want = (x - fit.mean(axis=0)) @ axes[:, row["component"] - 1] / np.sqrt(values[row["component"] - 1])
        assert abs(row["whitened"] - want) < 1e-10


@pytest.mark.parametrize("rows", [[], [[1, 2]], [[1, 2], [1, 2]], [None]])
def test_whitening_without_variance_is_empty(spark, rows):
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id bigint, vector array<bigint>")
    assert embedding_whitening.whitened(vectors, embedding_whitening.fit_whitening(vectors, 4)).count() == 0


def test_directions_without_variance_give_no_component(spark):
    vectors = spark.createDataFrame([(i, [i, 2 * i, 0]) for i in range(9)], "vec_id bigint, vector array<bigint>")
    model = embedding_whitening.fit_whitening(vectors, 4)
    assert len(model.values) == 1 and abs(model.values[0] / model.total - 1) < 1e-12
