"""Mixing sources to target token counts by entropy balancing.

Each source gets a target: its weight's share of all tokens, but at most
``most`` times what it has; what a full source cannot take is shared by the
others.  The document rates nearest to the present corpus (in relative entropy
over tokens) that meet the targets are exponentials of the sources' dual
variables.  Newton's method finds these from sums that Spark gathers per
source.

Rates become whole copies: every document gets the whole part of its rate, and
some get one more.  How many of each length do is settled from the longest
length down, each taking up what the longer ones left over; the last error is
then about the shortest document's length.  Hashes of the ids pick which.

Defined results: a null or empty text has size 0 and takes nothing; a null
source is a source of its own, sorted last; repeated rows count as documents of
their own, and an empty table gives an empty mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.plans.keys import assign_surrogate_keys
from ledgerlens.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which the documents of one source and length are dealt for ranking.
DEALT = 4096
NEWTON_STEPS = 50
#: Tables of sources or lengths are broadcast up to this many rows, and shuffled beyond.
BROADCAST_ROWS = 100_000
#: Stands for a null source; other names are marked with a leading "=".
NO_SOURCE = "none"


def targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """``source_size`` and ``target`` of each source; weights repeat over the sorted sources."""
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = assign_surrogate_keys(totals.withColumn("last", F.col("source") == NO_SOURCE), "place",
                                     ["last", "source"])
    weight = F.array(*[F.lit(float(w)) for w in weights])[((F.col("place") - 1) % len(weights)).cast("int")]
    sources = numbered.select("source", "source_size", weight.alias("weight"),
                              (F.col("source_size") * F.lit(float(most))).alias("limit")).checkpoint()
    full = F.lit(False)
    while True:  # each pass fills at least one more source
        row = sources.select(
            F.sum("source_size").alias("all"), F.sum(F.when(full, F.col("limit"))).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"), F.count(F.when(full, 1)).alias("full")).first()
        share = ((row["all"] or 0) - (row["taken"] or 0.0)) / row["open"] if row["open"] else 0.0
        now = full | (F.col("weight") * F.lit(share) >= F.col("limit"))
        if not row["open"] or sources.where(now).count() == row["full"]:
            target = F.when(full, F.col("limit")).otherwise(F.col("weight") * F.lit(share))
            return sources.select("source", "source_size", target.alias("target"))
        full = now


def balanced_rates(sources: DataFrame) -> DataFrame:
    """``sources`` with ``rate``, the exponential of the dual variable that meets the target.

    The dual is the sum over sources of ``source_size * exp(x) - target * x``.
    It is convex and its Hessian is diagonal, so Newton's steps run as column
    arithmetic on all sources at once, until no source misses its target by
    more than a millionth.
    """
    reachable = (F.col("source_size") > 0) & (F.col("target") > 0)
    duals = sources.withColumn("x", F.when(reachable, F.lit(0.0))).checkpoint()
    met = F.col("source_size") * F.exp("x")
    for _ in range(NEWTON_STEPS):
        if duals.where(F.abs(met - F.col("target")) > 1e-6 * F.col("target")).isEmpty():
            break
        step = (F.col("target") - met) / met
        duals = duals.withColumn("x", F.col("x") + F.least(step, F.lit(1.0))).checkpoint()
    return duals.withColumn("rate", F.coalesce(F.exp("x"), F.lit(0.0))).drop("x")


def _extra_copies(lengths: pd.DataFrame) -> pd.DataFrame:
    """How many documents of each length get one more copy, longest first."""
    lengths = lengths.sort_values("size", ascending=False)
    rate = float(lengths["rate"].iloc[0])
    part = max(0.0, rate - np.floor(rate + 1e-5))
    left, extra = 0.0, []
    for size, n in zip(lengths["size"].to_numpy(), lengths["n"].to_numpy()):
        left += part * size * n
        k = int(np.clip(np.floor(left / size + 0.5), 0, n)) if size and part else 0
        left -= k * size
        extra.append(k)
    return lengths.assign(extra=extra)[["source", "size", "n", "extra"]]


def _joined(rows: DataFrame, small: DataFrame, on: list[str]) -> DataFrame:
    """A join that sends ``small`` to all tasks if it is known to have few rows."""
    few = small.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(small) if few else small, on)


def mix(docs: DataFrame, weights: list[float], most: float = 3.0, key: str = "doc_id", text: str = "text",
        source: str = "source") -> DataFrame:
    """One row per document: ``key``, ``size``, ``source_size``, ``target`` and ``copies``."""
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(NO_SOURCE))
    sizes = docs.select(F.col(key).alias("key"), name.alias("source"), size.alias("size")).checkpoint()
    rates = balanced_rates(targets(sizes, weights, most)).checkpoint()

    counts = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    lengths = (_joined(counts, rates, ["source"]).groupBy("source").applyInPandas(
        _extra_copies, "source string, size bigint, n bigint, extra bigint").checkpoint())
    rated = _joined(_joined(sizes, lengths, ["source", "size"]), rates, ["source"])

    # Documents of one source and length are alike; a hash order of their keys picks those
    # with one more copy.  The order is dealt into parts, so that no length is ranked whole.
    order = F.xxhash64("key")
    group = ["source", "size", "part"]
    some = rated.where("extra > 0 and extra < n").withColumn("part", F.pmod(order, F.lit(DEALT)))
    parts = some.groupBy(*group).agg(F.count(F.lit(1)).alias("m"), F.first("extra").alias("wanted"))
    before = F.sum("m").over(Window.partitionBy("source", "size").orderBy("part")) - F.col("m")
    room = parts.select(*group, (F.col("wanted") - before).alias("room"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(order, "key"))
    some = some.withColumn("rank", rank).join(room, group).withColumn("more", (F.col("rank") <= F.col("room")).cast("int"))
    rest = rated.where("extra = 0 or extra = n").withColumn("more", (F.col("extra") > 0).cast("int"))

    copies = F.when(F.col("size") > 0, F.floor(F.col("rate") + 1e-5) + F.col("more")).otherwise(F.lit(0))
    shown = [F.col("key").alias(key), "size", "source_size", "target", copies.cast("bigint").alias("copies")]
    return rest.select(*shown).unionByName(some.select(*shown))
