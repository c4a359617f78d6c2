"""Streaming jobs over a bank folder's feeds.

Each job ingests the feed file(s) of a folder into a de-duplicated ledger
(exactly once, resumable) and then brings its aggregate up to date from that
ledger.  Runs use ``availableNow`` triggers: they process whatever has
arrived and stop, so a scheduler can run them repeatedly; checkpoints make a
later run continue exactly where the previous one stopped.  Output lives in
stable folders under the shared root, keyed by the source folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.shape import conform
from ledgerlens.sources.bank import read_table
from ledgerlens.session import job_folder
from ledgerlens.streaming import aggregates, changelog, ledger


def _root(spark: SparkSession, path: str) -> str:
    return job_folder(spark, "feed_streams", hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12])


def feed_files(path: str, table: str) -> str:
    """The feed files of ``table`` in a bank folder: ``<table>.parquet`` and any
    ``<table>.parquet*`` files or folders delivered after it."""
    return f"{path.rstrip('/')}/{table}.parquet*"


def ingest_feed(spark: SparkSession, path: str, table: str) -> str:
    """Bring the ledger of ``table`` up to date and return its folder."""
    root = _root(spark, path)
    target = f"{root}/{table}_ledger"
    ledger.ingest(spark, feed_files(path, table), target, f"{root}/_checkpoints/{table}_ingest", table)
    return target


def account_txn_stream_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Ingest account postings exactly once; the ledger's rows."""
    return ledger.read_ledger(spark, ingest_feed(spark, path, "account_transactions"),
                              "account_transactions")


def card_txn_stream_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Ingest card transactions exactly once; the card ledger's rows."""
    return ledger.read_ledger(spark, ingest_feed(spark, path, "card_transactions"), "card_transactions")


class Result(NamedTuple):
    """A result over a ledger's stream that is kept current in a changelog.

    ``changed`` is for results without state: it takes a batch of the stream and the whole ledger.
    """

    table: str
    build: Callable[[DataFrame, SparkSession, str], DataFrame]
    keys: list[str]
    schema: str
    changed: Callable[[DataFrame, DataFrame], DataFrame] | None = None


def _category_spend(stream: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    return aggregates.category_daily_card_spend(stream, read_table(spark, path, "merchants"))


RESULTS = {
    "account_running_totals": Result(
        "account_transactions", lambda stream, *_: aggregates.account_running_totals(stream), ["account_id"],
        "account_id bigint, n_txns bigint, net_amount decimal(24,2), last_txn_at timestamp_ntz"),
    "channel_hourly_counts": Result(
        "account_transactions", lambda stream, *_: aggregates.channel_hourly_counts(stream), ["window_start", "channel"],
        "window_start timestamp_ntz, window_end timestamp_ntz, channel string, n_txns bigint, net_amount decimal(24,2)"),
    "card_velocity_alerts": Result(
        "card_transactions", lambda stream, *_: stream.select("txn_timestamp"), ["card_id", "window_start"],
        "card_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, n_txns bigint, total_amount decimal(24,2)",
        aggregates.changed_card_alerts),
    "category_daily_card_spend": Result(
        "card_transactions", _category_spend, ["day", "category"],
        "day date, category string, n_purchases bigint, purchase_amount decimal(24,2), "
        "n_refunds bigint, refund_amount decimal(24,2)"),
}


def _maintained(spark: SparkSession, path: str, name: str) -> DataFrame:
    aggregates.require_utc(spark)
    result, root = RESULTS[name], _root(spark, path)
    folder = ingest_feed(spark, path, result.table)
    stream = ledger.ledger_stream(spark, folder, result.table)
    changed = result.changed and (
        lambda batch: result.changed(batch, ledger.read_ledger(batch.sparkSession, folder, result.table)))
    changelog.maintain(result.build(stream, spark, path), f"{root}/{name}", f"{root}/_checkpoints/{name}", changed=changed)
    return stored_result(spark, path, name)


def stored_result(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One of ``RESULTS`` as the last run left it; no stream is run."""
    result = RESULTS[name]
    return conform(changelog.current(spark, f"{_root(spark, path)}/{name}", result.keys, result.schema), result.schema)


def streaming_account_running_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per-account postings, net amount and latest posting time, kept current."""
    return _maintained(spark, path, "account_running_totals")


def streaming_channel_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """Postings and net amount per hour and channel, kept current."""
    return _maintained(spark, path, "channel_hourly_counts")


def streaming_card_velocity_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Cards used three or more times within a 10-minute window sliding by 5 minutes."""
    return _maintained(spark, path, "card_velocity_alerts")


def streaming_category_daily_card_spend(spark: SparkSession, path: str) -> DataFrame:
    """Daily card purchases and refunds per merchant category, kept current."""
    return _maintained(spark, path, "category_daily_card_spend")


def refresh_and_compact(spark: SparkSession, path: str) -> DataFrame:
    """Bring all four results up to date and compact them; each one's rows and the transactions they count."""
    for name, result in RESULTS.items():
        _maintained(spark, path, name)
        changelog.compact(spark, f"{_root(spark, path)}/{name}", result.keys, result.schema)
    counted = {name: F.col("n_txns") for name in RESULTS} | {"category_daily_card_spend": F.expr("n_purchases + n_refunds")}
    sizes = [stored_result(spark, path, name).agg(F.lit(f"streaming_{name}").alias("result"), F.count(F.lit(1)).alias("n_rows"),
                                                  F.coalesce(F.sum(n), F.lit(0)).alias("n_txns")) for name, n in counted.items()]
    return conform(reduce(DataFrame.unionByName, sizes), "result string, n_rows bigint, n_txns bigint")
