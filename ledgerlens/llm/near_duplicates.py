"""Groups of documents with nearly the same word shingles.

1. Documents with equal shingle sets are one node.
2. A node's signature holds the low bits of its minimum shingle hash under each
   of ``SLOTS`` hash functions.  Two signatures differ in a slot about as often
   as the sets differ.
3. Multi-index Hamming join: if two signatures of ``n`` chunks differ in fewer
   than ``2 * n`` slots, then one of the chunks has at most one difference.  Every
   chunk is indexed once for each slot left out, so all such pairs meet.
4. Nodes connected by close signatures make a family.  Within each family the
   links are decided on the full shingle sets; linked nodes make a group.

The number of chunks follows from the threshold: at 0.85 a pair's signatures
differ in 4.8 of 32 slots on average, and in more than the 13 that 7 chunks allow
with a probability near 1 in 10,000; 0.8 takes 8 chunks.

Defined results: a text with fewer words than a shingle has one shingle of them
all; a null, empty or blank text has none and stands alone; repeated rows are
in one group; rows without a key belong to their text's group.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.functions.graph import connected_components
from ledgerlens.llm.group_links import meet, spanning_pairs, whole_groups
from ledgerlens.llm.shingles import long_text_set, mixed, shingle_sets
from ledgerlens.llm.textbytes import STEP_BYTES, steps, utf8
from ledgerlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
#: Slots of a signature.
SLOTS = 32
#: Share of the pairs at the threshold whose signatures may differ in too many slots to meet.
MISSED = 2e-4
#: Rows of a group in one block: of signatures, and of shingle sets.
SIGNATURE_BLOCK, SET_BLOCK = 16384, 512
#: Documents looked up by a broadcast of their keys at most; more are looked up by a join.
BROADCAST_KEYS = 1_000_000

_SEEDS = np.random.default_rng(5).integers(0, 1 << 63, (SLOTS, 2), np.uint64) | np.uint64(1)
_SUMMARY = "struct<n: bigint, h1: bigint, h2: bigint, signature: binary>"
_LINK = "src bigint, dst bigint"


def _sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, ends = utf8(texts)
    for first, last in steps(ends):
        own = ends[first:last + 1]
        if own[-1] - own[0] > STEP_BYTES:
            found = long_text_set(data[own[0]:own[-1]], SHINGLE_WORDS, STEP_BYTES)
            yield found, np.array([0, len(found)])
        else:
            yield shingle_sets(data[own[0]:own[-1]], own - own[0], SHINGLE_WORDS)


def summaries(text: Column) -> Column:
    """Size, 128-bit fingerprint and signature of each text's shingle set."""

    @arrow_udf(_SUMMARY)
    def summarise(texts: pa.Array) -> pa.Array:
        parts = []
        for shingles, begins in _sets(texts):
            n = np.diff(begins)
            some = n > 0
            firsts = begins[:-1][some]
            prints = np.zeros((2, len(n)), np.uint64)
            slots = np.zeros((len(n), SLOTS), np.uint16)
            if some.any():
                prints[0, some] = np.add.reduceat(mixed(shingles), firsts)
                prints[1, some] = np.add.reduceat(mixed(shingles ^ _SEEDS[0, 0]), firsts)
                for k, (a, b) in enumerate(_SEEDS):
                    low = np.minimum.reduceat((shingles ^ b) * a, firsts)
                    slots[some, k] = mixed(low).astype(np.uint16)
            parts.append((n, prints.view(np.int64), slots))
        if not parts:
            return pa.array([], pa.struct([("n", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()), ("signature", pa.binary())]))
        rows = np.concatenate([x[2] for x in parts])
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([x[0] for x in parts])), *(pa.array(np.concatenate([x[1][i] for x in parts])) for i in (0, 1)),
             pa.array([row.tobytes() for row in rows], pa.binary())], ["n", "h1", "h2", "signature"])

    return summarise(text)


def chunks_for(percent: int) -> int:
    """The fewest chunks with which pairs that share ``percent`` per cent meet, but for a share of ``MISSED``."""
    same, chunks = percent / 100, 1
    while sum(comb(SLOTS, k) * (1 - same) ** k * same ** (SLOTS - k) for k in range(2 * chunks, SLOTS + 1)) > MISSED:
        chunks += 1
    return chunks


def index_rows(nodes: DataFrame, chunks: int) -> DataFrame:
    """Each node once for every chunk and slot left out: ``group`` hashes the other slots of the chunk.

    ``slots`` keeps 8 bits of every slot, enough to drop most pairs that are not close.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column("node").to_numpy()
            slots = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(len(node), SLOTS)
            short = pa.array([row.tobytes() for row in slots.astype(np.uint8)], pa.binary())
            for number, chunk in enumerate(np.array_split(np.arange(SLOTS), chunks)):
                for out in chunk:
                    key = np.full(len(node), number * SLOTS + out + 1, np.uint64)
                    for slot in chunk[chunk != out]:
                        key = mixed(key * np.uint64(65599) + slots[:, slot])
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("node"), short],
                                                     ["group", "node", "slots"])

    return nodes.select("node", "signature").mapInArrow(index, "group bigint, node bigint, slots binary")


def _link_batch(node: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate(x) if pairs else np.zeros(0, np.int64) for x in (zip(*pairs) if pairs else ((), ())))
    return pa.RecordBatch.from_arrays([pa.array(node[a.astype(np.int64)]), pa.array(node[b.astype(np.int64)])], ["src", "dst"])


def close_signatures(index: DataFrame, distance: int) -> DataFrame:
    """Links that connect all nodes whose signatures differ in at most ``distance`` slots."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches):
            sizes = np.diff(np.append(starts, batch.num_rows))
            if (sizes == 1).all():
                continue
            slots = np.frombuffer(b"".join(batch.column("slots").to_pylist()), np.uint8).reshape(-1, SLOTS)
            side = batch.column("side").to_numpy()
            heads = np.repeat(starts, sizes)
            close = (slots != slots[heads]).sum(axis=1) <= distance
            rows = np.arange(len(slots))
            star = close & (rows != heads)
            pairs = [(heads[star], rows[star])]
            for k in np.flatnonzero((np.add.reduceat(~close, starts) > 0) & (sizes > 2)):
                own = slots[starts[k]:starts[k] + sizes[k]]
                found = spanning_pairs(len(own), lambda i: (own != own[i]).sum(axis=1) <= distance,
                                       side[starts[k]:starts[k] + sizes[k]])
                if found:
                    pairs.append(tuple(np.array(found).T + starts[k]))
            yield _link_batch(batch.column("node").to_numpy(), pairs)

    return meet(index, SIGNATURE_BLOCK).mapInArrow(link, _LINK).distinct()


def similar_sets(members: DataFrame, percent: int) -> DataFrame:
    """Links that connect all nodes of a family with similar shingle sets (``group``, ``node``, ``shingles``)."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches):
            stops = np.append(starts, batch.num_rows)
            side, pairs = batch.column("side").to_numpy(), []
            for start, stop in zip(stops[:-1], stops[1:]):
                sets = batch.column("shingles").slice(start, stop - start)
                begins = np.asarray(sets.offsets).astype(np.int64)
                _, ids = np.unique(sets.flatten().to_numpy(), return_inverse=True)
                begins = begins - begins[0]
                sizes = np.diff(begins)
                has = np.zeros(ids.max() + 1, bool)

                def near(i: int) -> np.ndarray:
                    own = ids[begins[i]:begins[i + 1]]
                    has[own] = True
                    shared = np.add.reduceat(has[ids], begins[:-1], dtype=np.int64)
                    has[own] = False
                    return 100 * shared >= percent * (sizes + sizes[i] - shared)

                if stop - start > 1 and (found := spanning_pairs(int(stop - start), near, side[start:stop])):
                    pairs.append(tuple(np.array(found).T + start))
            yield _link_batch(batch.column("node").to_numpy(), pairs)

    return meet(members, SET_BLOCK).mapInArrow(link, _LINK)


def _with_shingles(nodes: DataFrame) -> DataFrame:
    """``group``, ``node`` and ``shingles`` of nodes given with their text."""

    @arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        parts = list(_sets(texts))
        begins = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))])
        values = np.concatenate([s for s, _ in parts]).view(np.int64)
        return pa.LargeListArray.from_arrays(pa.array(begins), pa.array(values)).cast(pa.list_(pa.int64()))

    return nodes.select("group", "node", shingles("text").alias("shingles"))


def near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (the smallest key of the group) of every row.

    Two documents link if their sets share at least ``percent`` per cent of their union.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    every = docs.select("key", summaries(F.col("text")).alias("set")).select("key", "set.*").checkpoint()
    nodes = (every.where("n > 0 and key is not null").groupBy("h1", "h2")
             .agg(F.min("key").alias("key"), F.first("signature").alias("signature"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    chunks = chunks_for(percent)
    close = close_signatures(index_rows(nodes, chunks), 2 * chunks - 1)
    families = connected_components(close).withColumnRenamed("label", "group")

    # The texts of nodes in a family; a key that stands for several texts brings the one that fits.
    wanted = nodes.select("key", "h1", "h2", "node").join(families, "node").checkpoint()
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_KEYS else wanted
    found = docs.join(wanted, "key")
    repeated = every.where("n > 0").groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if not repeated.isEmpty():
        own = summaries(F.col("text"))
        found = (found.withColumn("set", own).where("set.h1 = h1 and set.h2 = h2")
                 .groupBy("node").agg(F.first("group").alias("group"), F.first("text").alias("text")))
    links = similar_sets(_with_shingles(found), percent)

    groups = connected_components(links)
    labelled = nodes.join(groups, "node", "left").select(
        "h1", "h2", "key", F.coalesce("label", "node").alias("label")).checkpoint()
    lowest = labelled.groupBy("label").agg(F.min("key").alias("component_id"))
    classes = labelled.join(lowest, "label").select("h1", "h2", "component_id", F.lit(True).alias("some"))
    every = every.withColumn("some", F.col("n") > 0)
    return every.join(classes, ["some", "h1", "h2"], "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
