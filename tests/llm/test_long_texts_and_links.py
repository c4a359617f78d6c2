"""Texts far longer than one vectorised step, and links within large groups."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language_mixture, shingles, token_encoding
from ledgerlens.llm.group_links import spanning_pairs
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.repeated_passages import without_repeats

#: Several steps long, and small enough for a session with 1 GB.
MEGABYTES = 4


def components(n, pairs):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


@pytest.mark.parametrize("two_blocks", [False, True])
def test_links_form_a_forest_and_connect_what_all_links_do(two_blocks):
    draw = np.random.default_rng(3)
    for _ in range(300):
        n = int(draw.integers(2, 25))
        linked = draw.random((n, n)) < draw.choice([0.02, 0.1, 0.3, 0.9])
        linked |= linked.T
        side = draw.integers(0, 2, n) if two_blocks else None
        found = spanning_pairs(n, lambda i: linked[i], side)
        every = list(zip(*np.nonzero(linked)))
        assert len(found) < n and all(linked[a, b] for a, b in found)
        within = [(a, b) for a, b in every if two_blocks and side[a] == side[b]]
        assert components(n, [*found, *within]) == components(n, every)


def test_equal_groups_take_fewer_links_than_rows():
    group = np.repeat(np.arange(5), 400)
    assert len(spanning_pairs(2000, lambda i: group == group[i])) == 1995


def test_shingles_do_not_depend_on_where_a_text_is_cut():
    draw = np.random.default_rng(4)
    for size in range(1, 12):
        for _ in range(20):
            data = draw.choice(np.frombuffer(b"ab cd\n", np.uint8), int(draw.integers(1, 80)))
            whole = shingles.shingle_sets(data, np.array([0, len(data)]), 3)[0]
            assert (shingles.long_text_set(data, 3, size) == whole).all()


@pytest.fixture(scope="module")
def long_texts(spark):
    """Two copies of one text, of which the second has another first word, and a short text."""
    word = F.transform(F.sequence(F.lit(1), F.lit(MEGABYTES << 16)), lambda x: F.substring(F.hex(F.xxhash64(x)), 1, 15))
    long = spark.range(2).select(F.col("id").alias("doc_id"),
                                 F.concat_ws(" ", F.concat(F.lit("first"), "id"), F.array_join(word, " ")).alias("text"))
    rows = long.unionByName(spark.createDataFrame([(2, "a short text")], "doc_id bigint, text string"))
    return rows.repartition(3, "doc_id").checkpoint()


def test_long_copies_are_grouped(long_texts):
    found = {r["doc_id"]: r for r in near_duplicates(long_texts).collect()}
    assert found[0]["n_shingles"] == (MEGABYTES << 16) - 3
    assert [found[i]["component_id"] for i in range(3)] == [0, 0, 2]


def test_long_copies_are_cut_out(long_texts):
    found = {r["doc_id"]: r for r in without_repeats(long_texts, 400).collect()}
    # All but the first word, which differs in its last byte.
    assert found[0]["kept"] == b"first0" and found[1]["kept"] == b"first1"
    assert found[0]["n_spans"] == 1 and found[2]["n_removed"] == 0


def test_long_texts_survive_encoding(long_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    both = token_encoding.with_decoded_text(token_encoding.with_token_ids(long_texts, path), path)
    assert both.where("decoded = text").count() == 3


def test_long_texts_have_a_language(spark, long_texts):
    labelled = long_texts.withColumn("lang", F.when(F.col("doc_id") == 2, "words").otherwise("codes"))
    model = language_mixture.fit(labelled)
    found = labelled.select("lang", language_mixture.language_of(F.col("text"), model)["lang"].alias("found"))
    assert found.where("lang = found").count() == 3
