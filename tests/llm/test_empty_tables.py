"""Text and page operators on tables without rows, without text, and with columns named like their own."""

import os

from pyspark.sql import functions as F

from ledgerlens.llm import personal_data, token_encoding, web_archives
from ledgerlens.session import job_folder

CLASHES = ["spans", "found", "kind", "digest", "size", "type", "payload", "record", "ids", "decoded"]


def docs(spark, rows):
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    return made.select("*", *[F.lit("clash").alias(name) for name in CLASHES])


def test_personal_data_without_texts(spark):
    for rows in ([], [(1, None), (2, "")], [(3, "write to ann@example.com")]):  # a made-up address
        given = docs(spark, rows)
        tagger = personal_data.fit_tagger(given)
        got = given.select("doc_id", personal_data.personal_spans(F.col("text"), tagger).alias("s"), "kind").collect()
        assert [(r["doc_id"], len(r["s"]), r["kind"]) for r in got] == [(i, int("@" in (t or "")), "clash") for i, t in rows]


def test_tokens_without_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for rows in ([], [(1, None), (2, "")]):
        given = docs(spark, rows)
        got = token_encoding.with_token_ids(given, path).collect()
        assert [(r["doc_id"], list(r["token_ids"]), r["ids"]) for r in got] == [(i, [], "clash") for i, _ in rows]


def test_archives_without_pages(spark):
    pages = docs(spark, [(1, "<p>a</p>"), (2, None)]).selectExpr("doc_id page_id", "'http://a.example/' url", "text html", *CLASHES)
    for given, n in ((pages.where("false"), 0), (pages, 2)):
        folder = job_folder(spark, "test-empty-archives", fresh=True)
        web_archives.write_archives(given, folder)
        assert web_archives.assemble(web_archives.read_records(spark, folder)).count() == n
