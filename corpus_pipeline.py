"""From raw documents to token ids, in stages.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)`` and
returns a DataFrame; all but the last return the columns of ``docs``.  ``run``
applies them to the ``documents`` table of a folder and writes what each stage
returns before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import language_mixture, personal_data, source_mixing, token_encoding
from ledgerlens.llm.jobs import MOST_COPIES, SOURCE_WEIGHTS, table, tokenizer_path
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.session import ensure_checkpoint_dir, job_folder

#: Tables of document keys are broadcast up to this many rows, and joined by a shuffle beyond.
BROADCAST_KEYS = 1_000_000
#: Documents that share this part of their word shingles are copies, of which one stays.
COPY_PERCENT = 80


def _few(keys: DataFrame) -> DataFrame:
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def in_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a language; without any labelled one to learn from, all documents."""
    model = language_mixture.fit(docs)
    if not model.languages:
        return docs
    return docs.where(language_mixture.language_of(F.col("text"), model)["lang"] != language_mixture.UNKNOWN)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    ensure_checkpoint_dir(spark)
    groups = near_duplicates(docs, COPY_PERCENT).checkpoint()
    others = groups.where("component_id != doc_id").select("doc_id").distinct()
    kept = docs.join(_few(others), "doc_id", "left_anti").select(*docs.columns)
    if groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of personal data in its place."""
    tagger = personal_data.fit_tagger(docs)
    masked = docs.withColumn("text", personal_data.masked(F.col("text"), tagger))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def in_target_shares(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources have their shares of the words."""
    mixed = source_mixing.mix(docs, SOURCE_WEIGHTS, MOST_COPIES)
    copies = _few(mixed.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies")))
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"])).where("_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, and whether these decode to the text; null and empty texts have none."""
    encoded = token_encoding.with_token_ids(docs, tokenizer_path(), decoded="decoded")
    return encoded.select(*docs.columns, "token_ids", F.size("token_ids").alias("n_tokens"),
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("decodes"))


STAGES = [
    ("language", in_known_languages),
    ("near_duplicates", one_of_each_group),
    ("personal_data", without_personal_data),
    ("source_mix", in_target_shares),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result for the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        out = job_folder(spark, "corpus", name, fresh=True)
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
