"""Page and vector operators against brute force, on rows made up for the tests."""

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import embedding_links, inner_products, url_templates, web_archives
from ledgerlens.session import job_folder


def test_rules_and_templates(spark):
    urls = [(i, f"http://shop.example.com/ads/{i}") for i in range(40)]
    urls += [(100 + i, f"https://shop.example.com/books/title-{i}?x=1") for i in range(40)]
    urls += [(200, "no address"), (201, None), (202, "http://WWW.Example.COM"), (203, "http://shop.example.com/ads/0")]
    pages = spark.createDataFrame(urls, "page_id bigint, url string").withColumn("host", F.lit("clash"))
    rules = {"example.com/ads/1": "block", "example.com/books/title-1": "allow"}
    got = {r["page_id"]: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert got[1]["rule"] == "example.com/ads/1" and got[1]["verdict"] == "block"
    assert got[2]["rule"] is None and got[2]["verdict"] == "block"  # as its labelled neighbours
    assert got[102]["rule"] is None and got[102]["verdict"] == "allow"
    assert (got[200]["host"], got[200]["path"], got[201]["host"]) == ("", "", "")
    assert (got[202]["host"], got[202]["path"]) == ("www.example.com", "")
    assert url_templates.judge_urls(pages.where("false"), rules).count() == 0


def test_templates_differ_at_any_depth(spark):
    deep = "example.com/a/b/c/d/e/"
    urls = [(100 * k + i, f"http://{deep}{kind}/{i}") for k, kind in enumerate(["ads", "books"]) for i in range(40)]
    pages = spark.createDataFrame(urls, "page_id bigint, url string")
    judged = url_templates.judge_urls(pages, {deep + "ads/1": "block", deep + "books/1": "allow"})
    got = {r["page_id"]: (r["template"], r["verdict"]) for r in judged.collect()}
    assert len(got) == len(urls)
    assert (got[2], got[102]) == (("/a/b/c/d/e/ads/*", "block"), ("/a/b/c/d/e/books/*", "allow"))


def test_similar_siblings_are_merged(spark):
    kinds = ["ads", "books", "promo", "films", "plain"]
    urls = [(100 * k + i, f"http://example.com/{kind}/{i}") for k, kind in enumerate(kinds) for i in range(40)]
    pages = spark.createDataFrame(urls, "page_id bigint, url string")
    verdicts = {"ads": "block", "promo": "block", "books": "allow", "films": "allow"}
    # A rule for 1 also fits 10 to 19: eleven labels for each kind but the last.
    judged = url_templates.judge_urls(pages, {f"example.com/{kind}/1": verdict for kind, verdict in verdicts.items()})
    got = {r["page_id"]: (r["template"], r["verdict"]) for r in judged.collect()}
    assert len(got) == len(urls)
    assert got[2] == got[202] == ("/(ads|promo)/*", "block")
    assert got[102] == got[302] == ("/(books|films)/*", "allow")
    assert got[402][0] == "/plain/*"  # without labels: as its parent


def test_archives_round_trip(spark):
    html = ["<p>one</p>", "", None, "<p>é\r\n\r\nWARC/1.1\r\n</p>", "<p>one</p>", "x" * 300_000]
    pages = spark.createDataFrame([(9 - i, None if i == 3 else f"http://a.example/{i} b", h) for i, h in enumerate(html)],
                                  "page_id bigint, url string, html string")
    folder = job_folder(spark, "test-archives", fresh=True)
    web_archives.write_archives(pages, folder)
    captures = web_archives.assemble(web_archives.read_records(spark, folder)).collect()
    got = {int(r["metadata"]["fields"]["key"]): r for r in captures}
    assert len(captures) == len(html)
    for i, text in enumerate(html):
        body, row = (text or "").encode(), got[9 - i]
        same = min(9 - j for j, other in enumerate(html) if (other or "") == (text or ""))
        assert row["response"]["size"] == len(body)
        assert row["response"]["digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row["response"]["type"] == ("response" if same == 9 - i else "revisit")
        assert row["request"]["type"] == "request"
        if same == 9 - i:
            assert bytes(row["response"]["payload"]) == body
        else:
            assert row["metadata"]["fields"]["refers-to-key"] == str(same)


def made_vectors(spark):
    draw = random.Random(8)
    rows = [(i, [draw.gauss(0, 1) for _ in range(6)]) for i in range(150)]
    rows += [(200 + i, [x + draw.gauss(0, 0.1) for x in rows[i][1]]) for i in range(40)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, [0.0] * 6), (303, None), (304, [1.0, None] + [0.0] * 4),
             (305, [float("nan")] * 6), (306, [float("inf")] * 6), (307, [])]
    return rows, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("n", F.lit(1))


def finite(vector):
    return bool(vector) and all(x is not None and abs(x) < float("inf") for x in vector)


def test_links_match_all_pairs(spark):
    rows, vectors = made_vectors(spark)
    some = {k: v for k, v in rows if finite(v) and any(v)}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    near = {k: [j for j, w in some.items() if j != k and dot(v, w) >= 0.9 * (dot(v, v) * dot(w, w)) ** 0.5]
            for k, v in some.items()}
    label = {k: k for k, _ in rows}
    for _ in rows:
        label |= {k: min([label[k], *(label[j] for j in near[k])]) for k in near}
    want = sorted((k, len(near.get(k, [])), label[k]) for k, _ in rows)
    assert sorted(map(tuple, embedding_links.linked_vectors(vectors, 0.9).collect())) == want
    assert embedding_links.linked_vectors(vectors.where("false"), 0.9).count() == 0


def test_best_partners_match_all_scores(spark):
    rows, vectors = made_vectors(spark)
    whole = {k: [int(x * 256 // 1) for x in v] for k, v in rows if finite(v)}
    want = []
    for k in whole:
        if k % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[k], w)), j) for j, w in whole.items() if j != k)
            want += [(k, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:5])]
    got = inner_products.top_partners(vectors, F.col("vec_id") % 20 == 0, 5)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert inner_products.top_partners(vectors.where("false"), F.lit(True), 5).count() == 0


def test_links_between_many_packs_do_not_copy_them(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "PACK_ROWS", 50)
    matrix = np.random.default_rng(5).normal(size=(2000, 64)).astype(np.float32)
    matrix[1::40] = matrix[::40] * 2
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id bigint, embedding array<float>")
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {p: p.stat().st_size for folder in folders for p in Path(folder.getPath()).rglob("shuffle_*")}
    before = files()
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_links.linked_vectors(vectors, 0.9).collect()}
    written = sum(size for path, size in files().items() if path not in before)
    assert got == {i: (int(i % 40 < 2), i - (i % 40 == 1)) for i in range(2000)}
    assert written < 6 * matrix.nbytes
