"""Streaming ingest and aggregates over feed files that arrive in several runs."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens.plans import streams
from ledgerlens.schema import SCHEMAS
from ledgerlens.streaming import changelog

from conftest import rows_of_spark

ARROW = pa.schema([("transaction_id", pa.int64()), ("account_id", pa.int64()),
                   ("txn_timestamp", pa.timestamp("us")), ("txn_type", pa.string()),
                   ("amount", pa.decimal128(14, 2)), ("channel", pa.string()),
                   ("description", pa.string())])


def _row(i, account, minute, amount, channel="UPI", ttype="deposit"):
    ts = dt.datetime(2025, 3, 1, 9, 0) + dt.timedelta(minutes=minute)
    value = None if amount is None else Decimal(amount)
    return (i, account, ts, ttype, value, channel, "Deposit")


def _write(folder, name, rows):
    table = pa.Table.from_pylist([dict(zip(ARROW.names, r)) for r in rows], schema=ARROW)
    pq.write_table(table, os.path.join(folder, name))


def test_ingest_and_totals_resume_without_double_counting(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    # Made-up postings: ids 1-6 first, then new ids 7-8 with re-sent copies of 2 and 5.
    first = [_row(1, 10, 0, "100.00"), _row(2, 10, 5, "-20.00", ttype="withdrawal"),
             _row(3, 11, 61, "7.50", channel=None), _row(4, None, 62, "1.00"),
             _row(5, 12, 120, None), _row(6, 10, 125, "3.25")]
    _write(feed, "account_transactions.parquet", first)
    ledger = streams.account_txn_stream_ingest(spark, feed)
    assert sorted(r.transaction_id for r in ledger.collect()) == [1, 2, 3, 4, 5, 6]
    early = streams.streaming_channel_hourly_counts(spark, feed)
    assert sum(r.n_txns for r in early.collect()) == 6

    later = [_row(7, 11, 180, "2.00"), _row(8, 10, 30, "4.00"), first[1], first[4]]
    _write(feed, "account_transactions.parquet.2", later)
    ledger = streams.account_txn_stream_ingest(spark, feed)
    assert sorted(r.transaction_id for r in ledger.collect()) == list(range(1, 9))
    # A run with nothing new changes nothing.
    assert streams.account_txn_stream_ingest(spark, feed).count() == 8

    totals = streams.streaming_account_running_totals(spark, feed)
    distinct = spark.createDataFrame(first + later[:2], ledger.schema).where("account_id IS NOT NULL")
    want = distinct.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.coalesce(F.sum("amount"), F.lit(Decimal("0.00"))).cast("decimal(24,2)").alias("net_amount"),
        F.max("txn_timestamp").alias("last_txn_at"))
    assert rows_of_spark(totals) == rows_of_spark(want)

    hourly = streams.streaming_channel_hourly_counts(spark, feed)
    got = {(r.window_start, r.channel): (r.n_txns, r.net_amount) for r in hourly.collect()}
    assert got == {
        (dt.datetime(2025, 3, 1, 9), "UPI"): (3, Decimal("84.00")),
        (dt.datetime(2025, 3, 1, 10), None): (1, Decimal("7.50")),
        (dt.datetime(2025, 3, 1, 10), "UPI"): (1, Decimal("1.00")),
        (dt.datetime(2025, 3, 1, 11), "UPI"): (2, Decimal("3.25")),
        (dt.datetime(2025, 3, 1, 12), "UPI"): (1, Decimal("2.00")),
    }


def _card_use(i, card, minute, amount, merchant=5, ttype="purchase"):
    ts = dt.datetime(2025, 3, 1, 9, 0) + dt.timedelta(minutes=minute)
    return (i, card, merchant, ts, ttype, Decimal(amount))


def _deliver(spark, feed, name, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(os.path.join(feed, name))


def test_card_streams_follow_several_deliveries(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    # Made-up card uses: the third use of card 1 within ten minutes arrives later, with a re-sent copy.
    _deliver(spark, feed, "merchants.parquet", "merchants", [(5, "Made-up Cafe", "food", "Pune", "MH")])
    first = [_card_use(1, 1, 0, "10.00"), _card_use(2, 1, 2, "2.50"), _card_use(3, 2, 1, "4.00", merchant=None)]
    _deliver(spark, feed, "card_transactions.parquet", "card_transactions", first)
    assert streams.card_txn_stream_ingest(spark, feed).count() == 3
    assert streams.streaming_card_velocity_alerts(spark, feed).count() == 0
    spend = {r.category: tuple(r)[2:] for r in streams.streaming_category_daily_card_spend(spark, feed).collect()}
    assert spend == {"food": (2, Decimal("12.50"), 0, Decimal("0.00")), None: (1, Decimal("4.00"), 0, Decimal("0.00"))}

    later = [first[0], _card_use(4, 1, 4, "1.00", ttype="refund")]
    _deliver(spark, feed, "card_transactions.parquet.2", "card_transactions", later)
    for _ in range(2):  # a run with nothing new changes nothing
        assert streams.card_txn_stream_ingest(spark, feed).count() == 4
        alerts = {tuple(r) for r in streams.streaming_card_velocity_alerts(spark, feed).collect()}
        assert alerts == {(1, start, start + dt.timedelta(minutes=10), 3, Decimal("13.50"))
                          for start in (dt.datetime(2025, 3, 1, 8, 55), dt.datetime(2025, 3, 1, 9, 0))}
        spend = {r.category: tuple(r)[2:] for r in streams.streaming_category_daily_card_spend(spark, feed).collect()}
        assert spend["food"] == (2, Decimal("12.50"), 1, Decimal("1.00"))


def test_card_alerts_keep_no_state_and_count_late_uses(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    # Made-up card uses: the third within ten minutes arrives after one that is a month later.
    month = 30 * 24 * 60
    for k, part in enumerate(([_card_use(1, 1, 0, "10.00"), _card_use(2, 1, 2, "2.50")],
                              [_card_use(3, 1, month, "4.00")], [_card_use(4, 1, 4, "1.00"), _card_use(5, None, 4, "1.00")])):
        _deliver(spark, feed, f"card_transactions.parquet.{k}", "card_transactions", part)
        alerts = {tuple(r) for r in streams.streaming_card_velocity_alerts(spark, feed).collect()}
        assert k == 2 or not alerts
    assert alerts == {(1, start, start + dt.timedelta(minutes=10), 3, Decimal("13.50"))
                      for start in (dt.datetime(2025, 3, 1, 8, 55), dt.datetime(2025, 3, 1, 9, 0))}
    checkpoints = f"{streams._root(spark, feed)}/_checkpoints"
    assert os.path.isdir(f"{checkpoints}/card_transactions_ingest/state")
    assert not os.path.isdir(f"{checkpoints}/card_velocity_alerts/state")


def test_compaction_keeps_results_and_streams_go_on(spark):
    feed = tempfile.mkdtemp(prefix="feed-")
    # Made-up postings and card uses in three deliveries; the last re-sends a posting of the first.
    _deliver(spark, feed, "merchants.parquet", "merchants", [(5, "Made-up Cafe", "food", "Pune", "MH")])
    postings = [_row(1, 10, 0, "1.00"), _row(2, 11, 5, "2.00"), _row(3, 10, 70, "4.00"), _row(4, 12, 130, None)]
    for k, part in enumerate((postings[:2], postings[2:3], [postings[3], postings[0]])):
        _write(feed, f"account_transactions.parquet.{k}", part)
        _deliver(spark, feed, f"card_transactions.parquet.{k}", "card_transactions", [_card_use(k, 1, k, "10.00")])
        sizes = {r.result: (r.n_rows, r.n_txns) for r in streams.refresh_and_compact(spark, feed).collect()}
    assert sizes == {"streaming_account_running_totals": (3, 4), "streaming_channel_hourly_counts": (3, 4),
                     "streaming_card_velocity_alerts": (2, 6), "streaming_category_daily_card_spend": (1, 3)}

    result = streams.RESULTS["account_running_totals"]
    folder = f"{streams._root(spark, feed)}/account_running_totals"
    rows = rows_of_spark(streams.stored_result(spark, feed, "account_running_totals"))
    assert [r[:3] for r in rows] == [(10, 2, 5), (11, 1, 2), (12, 1, 0)]
    # Nothing new, nothing written; readers open the base alone.
    assert not changelog.compact(spark, folder, result.keys, result.schema)
    opened = streams.stored_result(spark, feed, "account_running_totals").inputFiles()
    assert opened and all("generation=3/base" in name for name in opened)
    # A compaction that was stopped halfway left files but no mark of success.
    spark.read.parquet(f"{folder}_compacted/generation=3/base").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}_compacted/generation=4/base")
    assert rows_of_spark(streams.stored_result(spark, feed, "account_running_totals")) == rows
    _write(feed, "account_transactions.parquet.9", [_row(9, 11, 140, "8.00")])
    streams.refresh_and_compact(spark, feed)
    rows[1] = (11, 2, 10, dt.datetime(2025, 3, 1, 11, 20))
    assert rows_of_spark(streams.stored_result(spark, feed, "account_running_totals")) == rows
    assert os.path.isdir(f"{folder}_compacted/generation=5/base")
