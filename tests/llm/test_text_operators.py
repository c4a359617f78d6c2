"""Text operators against brute force and exact round trips, on texts made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import language_mixture, personal_data, source_mixing, token_encoding
from ledgerlens.llm.near_duplicates import chunks_for, close_signatures, index_rows, near_duplicates
from ledgerlens.llm.repeated_passages import Suffixes, without_repeats

SCHEMA = "doc_id bigint, text string, n string, h1 string"  # the last two clash with inner names


def made(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts], SCHEMA)


def copies_with_edits(seed, count):
    """Odd rows, and copies of one text with a few changed words."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 8))) for _ in range(400)]
    base = [draw.choice(words) for _ in range(220)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one TWO"), (6, "a" * 3000), (7, " ".join(base)),
            (7, " ".join(base)), (None, " ".join(base)), (8, "é ü " * 300)]
    for i in range(count):
        own = list(base)
        for _ in range(draw.randint(0, 9)):
            own[draw.randrange(len(own))] = draw.choice(words)
        rows.append((100 + i, " ".join(own)))
    return rows


def groups_by_brute_force(rows, percent=85):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(i):
                both = len(sets[i] & sets[j])
                if both and label[i] != label[j] and 100 * both >= percent * len(sets[i] | sets[j]):
                    label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
                    changed = True
    keys = {}
    for (key, _), x in zip(rows, label):
        if key is not None:
            keys[x] = min(key, keys.get(x, key))
    return sorted(((k, len(s), keys.get(x)) for (k, _), s, x in zip(rows, sets, label)), key=repr)


def test_near_duplicates_match_all_pairs(spark):
    rows = copies_with_edits(1, 60)
    got = near_duplicates(made(spark, rows)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == groups_by_brute_force(rows)
    assert near_duplicates(made(spark, [])).count() == 0
    got = near_duplicates(made(spark, rows), 80).collect()
    assert sorted((tuple(r) for r in got), key=repr) == groups_by_brute_force(rows, 80)


def test_signatures_of_a_lower_threshold_may_differ_more(spark):
    signature = lambda changed: np.where(np.isin(np.arange(32), changed), 1, 0).astype(np.uint16).tobytes()
    spread = [i for i in range(32) if i % 2][:15]
    nodes = spark.createDataFrame([(1, signature([])), (2, signature(spread))], "node bigint, signature binary")
    linked = lambda n: close_signatures(index_rows(nodes, n), 2 * n - 1).count()
    assert [linked(chunks_for(percent)) for percent in (85, 80)] == [0, 1]


def test_corpus_keeps_one_of_copies_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(220)]
    edited = lambda n: " ".join("new" if i % 20 == 10 and i < 20 * n else w for i, w in enumerate(words))
    docs = made(spark, [(1, edited(0)), (2, edited(4)), (3, edited(10))])  # 100, 83 and 62 per cent of the first
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_repeated_passages_match_all_windows(spark):
    rows = copies_with_edits(2, 30)
    texts = [(t or "").encode() for _, t in rows]
    seen = {}
    for text in texts:
        for i in range(len(text) - 399):
            seen[text[i:i + 400]] = seen.get(text[i:i + 400], 0) + 1
    want = []
    for (key, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(text, gone) if not g)
        want.append((key, len(text), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), kept))
    got = [(*r[:4], bytes(r[4])) for r in without_repeats(made(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert without_repeats(made(spark, [])).count() == 0


def test_suffixes_sort_as_their_bytes_do():
    raw = bytes(random.Random(9).choice(b"ab") for _ in range(1500)) + b"a" * 100
    places = np.arange(len(raw) - 12)
    suffixes = Suffixes(np.frombuffer(raw, np.uint8), places, 12)
    mixed, firsts = np.random.default_rng(9).permutation(places), np.array([0, 1, 4, 500, 502])
    found = suffixes.merge_sort(mixed.copy(), firsts)
    for a, b in zip(firsts, [*firsts[1:], len(places)]):
        assert found[a:b].tolist() == sorted(mixed[a:b].tolist(), key=lambda i: raw[i:i + 12])
    other = np.roll(places, -1)
    assert suffixes.equal_bytes(places, other).tolist() == [raw[i:i + 12] == raw[j:j + 12] for i, j in zip(places, other)]


def test_tokens_equal_the_undivided_encoding_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = copies_with_edits(3, 20) + [(9, "it's <|endoftext|> 'll  \n\n x" * 200), (10, "中文 𝒳́" * 500), (11, "  ")]
    encoded = token_encoding.with_token_ids(made(spark, rows), path)
    got = token_encoding.with_decoded_text(encoded, path).select("text", "token_ids", "decoded", "n", "h1").collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["token_ids"] == plain.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_pattern_spans():
    # Invented addresses and numbers; 4111111111111111 is the usual card number for tests.
    text = "x.y@mail.example.com 10.0.0.256 10.0.0.255 4111 1111 1111 1111 4111111111111112 +1 (555) 010-9999 a@b"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "x.y@mail.example.com"), ("ip", "10.0.0.255"), ("phone", "+1 (555) 010-9999")]
    assert [k for k, _, _ in personal_data.pattern_spans("pay 4111-1111-1111-1111 now")] == ["card"]


def test_tagger_adds_spans_and_masks(spark):
    draw = random.Random(4)
    # Invented card numbers, most of which fail the check digit.
    card = lambda: "".join(draw.choice("123456789") for _ in range(16))
    rows = [(i, f"the number {card()} came in version {i % 9}.0 of it") for i in range(300)] + [(900, None), (901, "")]
    docs = made(spark, rows)
    tagger = personal_data.fit_tagger(docs)
    spans = docs.select("text", personal_data.personal_spans(F.col("text"), tagger).alias("s")).collect()
    whole = sum(any(x["start"] == 11 and x["end"] == 27 for x in r["s"] or []) for r in spans)
    assert whole >= 290
    masked = [r[0] for r in docs.select(personal_data.masked(F.col("text"), tagger)).collect()]
    assert sum(m == f"the number [CARD] came in version {i % 9}.0 of it" for i, m in enumerate(masked[:300])) >= 290
    assert masked[300:] == [None, ""]


def test_languages_of_held_out_texts(spark):
    draw = random.Random(5)
    words = {"aa": ["kala", "mora", "tika", "sola"], "bb": ["schrun", "pfelt", "grosch", "zwarn"]}
    text = lambda lang, n=40: " ".join(draw.choice(words[lang]) for _ in range(n))
    labelled = spark.createDataFrame([(text(x), x) for x in words for _ in range(30)], "text string, lang string")
    model = language_mixture.fit(labelled)
    new = [text("aa"), text("bb"), text("aa", 300) + " " + text("bb", 100), None, "", "12 34"]
    docs = spark.createDataFrame([(t,) for t in new], "text string")
    got = [r[0] for r in docs.select(language_mixture.language_of(F.col("text"), model)).collect()]
    assert [g["lang"] for g in got] == ["aa", "bb", "aa", "und", "und", "und"]
    assert got[2]["languages"] == ["aa", "bb"] and 0.6 < got[2]["score"] < 0.85
    nothing = language_mixture.fit(labelled.where("false"))
    assert docs.select(language_mixture.language_of(F.col("text"), nothing)["lang"]).distinct().collect() == [("und",)]


def test_languages_do_not_depend_on_other_texts(spark):
    words = {"aa": "kala mora tika sola ", "bb": "schrun pfelt grosch zwarn "}
    labelled = spark.createDataFrame([(t * 30, x) for x, t in words.items()], "text string, lang string")
    model = language_mixture.fit(labelled)
    long = words["aa"] * 8000 + words["bb"] * 4  # a share below 1 in 1000
    found = lambda texts: [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(
        language_mixture.language_of(F.col("text"), model)).collect()]
    alone, among = found([long])[0], found([long, words["aa"] * 40 + words["bb"] * 40])[0]
    assert alone == among
    assert (alone["lang"], alone["languages"]) == ("aa", ["aa", "bb"])


def test_mix_meets_targets(spark):
    draw = random.Random(6)
    rows = [(i, "w " * draw.randint(0, 60), s) for i, s in enumerate(["a"] * 300 + ["b"] * 200 + [None] * 100 + ["c"] * 10)]
    docs = spark.createDataFrame([*rows, (0, None, "a"), (0, None, "a")], "doc_id bigint, text string, source string")
    got = source_mixing.mix(docs, [5, 2, 1], 3).collect()
    assert len(got) == len(rows) + 2
    taken = {}
    for r in got:
        assert 0 <= r["copies"] <= 3
        source = r["source_size"], r["target"]  # equal targets can belong to two sources
        taken[source] = taken.get(source, 0) + r["copies"] * r["size"]
    assert len(taken) == 4
    assert sum(target for _, target in taken) == pytest.approx(sum(r["size"] for r in got), rel=1e-6)
    for (_, target), words in taken.items():
        assert abs(words - target) <= 60
    again = source_mixing.mix(docs.repartition(5), [5, 2, 1], 3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    assert source_mixing.mix(docs.where("false"), [5, 2, 1], 3).count() == 0
