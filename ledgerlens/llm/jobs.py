"""Corpus jobs over the tables of one folder; each takes (spark, folder).

Results carry counts and digests of what the operators return, so that runs
can be compared without keeping texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (embedding_links, embedding_whitening, inner_products, language_mixture, near_duplicates,
                            personal_data, source_mixing, token_encoding, url_templates, web_archives, word_encoding)
from ledgerlens.llm import periodic_runs as periods
from ledgerlens.llm import repeated_passages as repeats
from ledgerlens.session import job_folder

#: Weights of the sources in the training mix, repeating over the sorted sources.
SOURCE_WEIGHTS = [5, 2, 1]
MOST_COPIES = 3
LINK_COSINE = 0.9
PASSAGE_BYTES = 400
LINK_PERCENT = 85
#: A run of repeated words has at least so many words and periods.
RUN_WORDS, RUN_PERIODS = 24, 3
#: Embeddings are whitened as whole multiples of 1 / 256, along this many components.
STEPS_PER_UNIT, COMPONENTS = 256, 4
#: Verdicts on hosts (with their subdomains) and paths that are settled by hand.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_mixture.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_mixture.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        "found.languages")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data by kind in every document, and where it is."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    tagger = personal_data.fit_tagger(docs)
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), tagger).alias("found"))
    certain = F.filter("found", lambda x: x["certain"])
    of_kind = lambda k: F.filter(certain, lambda x: x["kind"] == k)
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(joined(certain), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    both = token_encoding.with_token_ids(docs, tokenizer_path(), decoded="decoded")
    return both.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix in which sources have set shares of the words."""
    docs = table(spark, folder, "documents")
    mixed = source_mixing.mix(docs, SOURCE_WEIGHTS, MOST_COPIES)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page addresses may be used, by rule or by learned template."""
    return url_templates.judge_urls(table(spark, folder, "pages"), URL_RULES)


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as web archives and read back, with the payload's size and digest."""
    archives = job_folder(spark, "archives", fresh=True)
    web_archives.write_archives(table(spark, folder, "pages"), archives)
    captures = web_archives.assemble(web_archives.read_records(spark, archives).drop("payload"))
    noted = lambda name: F.col("metadata.fields")[name].cast("bigint")
    return captures.select(noted("key").alias("page_id"), F.col("response.size").alias("payload_bytes"),
                           F.col("response.digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
                           noted("refers-to-key").alias("refers_to"), F.col("response.uri").alias("uri"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings grouped by near-equal direction, with the one that stays for each group."""
    links = embedding_links.linked_vectors(table(spark, folder, "embeddings"), LINK_COSINE)
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def best_partners(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners by inner product of every fiftieth embedding."""
    found = inner_products.top_partners(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by near-equal wording, with the one that stays for each group."""
    groups = near_duplicates.near_duplicates(table(spark, folder, "documents"), LINK_PERCENT)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    cut = repeats.without_repeats(table(spark, folder, "documents"), PASSAGE_BYTES)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, the strongest one, and digests of all and of the text without them."""
    found = periods.periodic_runs(docs, RUN_WORDS, RUN_PERIODS)
    strength = lambda r: F.struct((-r["length"] / r["period"]).alias("falling"), r["start"], r["period"], r["length"])
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return (found.withColumn("best", F.array_min(F.transform("runs", strength)))
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def document_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, encoded word by word, with digests of its ids and of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return word_encoding.with_word_ids(table(spark, folder, "documents"), ranks, decode=True).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's place along the leading principal components, and how much of the variance these explain."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table(spark, folder, "embeddings").where(F.forall("embedding", finite))
    whole = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(STEPS_PER_UNIT * x.cast("double"))).alias("vector"))
    model = embedding_whitening.fit_whitening(whole, COMPONENTS)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.values]).cast("array<double>")
    return embedding_whitening.whitened(whole, model).select(
        "vec_id", "component", F.lit(model.count).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
