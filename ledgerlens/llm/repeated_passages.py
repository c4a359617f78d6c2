"""Removing every passage of a set length that also occurs elsewhere.

Prefix polynomial hashes give the hash of any stretch of a text at once.  The
suffixes of all texts are compared by these hashes over the passage length:

1. Each suffix has an anchor, the lowest-hashed short gram within its first
   ``length`` bytes, so equal passages have the same anchor.  Suffixes in a row
   with one anchor form a run.
2. Runs whose whole context occurs again repeat throughout.
3. What is left can repeat only in part, along the edges of common passages.
   Runs that share half a passage before or after the anchor meet in one task,
   where a merge sort puts the suffixes that begin equally far from it in
   order.  Two suffixes are compared at the first byte after their common
   extension, which a binary search over hashes finds.  Neighbours that have
   ``length`` bytes in common repeat; these bytes are then compared themselves,
   in case hashes collided.

Defined results: null and empty texts have no bytes; texts shorter than the
passage length lose nothing; matches never cross texts; a repeated row repeats
all its passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.group_links import meet, whole_groups
from ledgerlens.llm.shingles import mixed, powers
from ledgerlens.llm.textbytes import pieces, utf8, window_hashes
from ledgerlens.session import ensure_checkpoint_dir

#: An anchor is a gram of 2 ** GRAM_DOUBLINGS bytes.
GRAM_DOUBLINGS = 5
#: Runs of one group in a block, and runs of small groups whose suffixes are sorted at once.
BLOCK, SORTED_AT_ONCE = 4096, 2048
#: Suffixes compared, and bytes checked, in one vectorised step.
COMPARED_AT_ONCE, CHECKED_AT_ONCE = 1 << 15, 1 << 22
#: Texts looked up by a broadcast table of their marks at most; more are looked up by a join.
BROADCAST_TEXTS = 500_000

_BYTES = np.random.default_rng(31).integers(0, 1 << 63, (2, 256), np.uint64)
_PLACE = np.uint64((1 << 31) - 1)
RUN = ("key bigint, print bigint, low int, high int, anchor int, context bigint, check bigint, "
       "after bigint, before bigint")


class PrefixHashes:
    """Hashes of any stretches of ``data``."""

    def __init__(self, data: np.ndarray, table: int = 0):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[table][data] * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed(self._sum(start, end) + (end - start).astype(np.uint64))

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``size`` bytes at ``a`` and ``b`` have the same hash."""
        return self._sum(a, a + size) == self._sum(b, b + size)

    def _sum(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For each start, the place of the lowest-hashed gram within ``length`` bytes; the first, if tied."""
    hashes = window_hashes(data, GRAM_DOUBLINGS)
    width = length - (1 << GRAM_DOUBLINGS) + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    low = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if width > reach:
        low = np.minimum(low[:len(low) - (width - reach)], low[width - reach:])
    return (low & _PLACE).astype(np.int64)


def find_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of suffixes with one anchor, for texts given as ``key``, ``print`` and ``text``."""
    half = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ends = utf8(batch.column("text"))
            # A long text comes in pieces; a run that a piece cuts in two is found as two runs.
            for first, last, start, end in pieces(ends, length):
                own = np.clip(ends[first:last + 1], start, end) - start
                data = texts[start:end]
                at = anchors(data, length)
                if not len(at):
                    continue
                text = np.repeat(np.arange(last - first), np.diff(own))[:len(at)]
                fits = np.arange(len(at)) + length <= own[text + 1]
                new = np.ones(len(at), bool)
                new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (fits[1:] != fits[:-1])
                low = np.flatnonzero(new)
                high = np.append(low[1:], len(at)) - 1
                low, high = low[fits[low]], high[fits[low]]
                if not len(low):
                    continue
                mid, text = at[low], text[low]
                hashes = PrefixHashes(data)
                whole, check = hashes.of(low, high + length), PrefixHashes(data, 1).of(low, high + length)
                after, before = mid - half <= high, low < mid - half
                keys = [pa.array(hashes.of(np.where(has, a, 0), np.where(has, b, 0)).view(np.int64), mask=~has)
                        for has, a, b in ((after, mid, mid + half), (before, mid - half, mid))]
                rows = pa.array(text + first)
                place = lambda x: pa.array((x + start - ends[first + text]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(rows), batch.column("print").take(rows), place(low), place(high), place(mid),
                     pa.array(whole.view(np.int64)), pa.array(check.view(np.int64)), *keys],
                    ["key", "print", "low", "high", "anchor", "context", "check", "after", "before"])

    return docs.where(F.octet_length("text") >= length).mapInArrow(run, RUN)


def _looked_up(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """``docs`` with the lists in ``marks``, one row per text."""
    marks = marks.checkpoint()
    few = marks.count() <= BROADCAST_TEXTS
    return docs.join(F.broadcast(marks) if few else marks, ["key", "print"], how)


def cut_contexts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted runs; ``low`` to ``high`` are the suffixes to sort in ``group``."""
    lists = wanted.groupBy("key", "print").agg(F.collect_list(F.struct("group", "low", "high", "anchor")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = batch.column("text")[i].as_py().encode("utf-8", "surrogatepass")
                runs = batch.column("runs").slice(i, 1).flatten()
                group, low, high, anchor = (runs.field(k) for k in range(4))
                ends = high.to_numpy() + length
                parts = pa.array([data[a:b] for a, b in zip(low.to_pylist(), ends.tolist())], pa.binary())
                same = lambda c: pa.array(np.full(len(low), batch.column(c)[i].as_py(), np.int64))
                node = pa.array(mixed(low.to_numpy().astype(np.uint64) ^ np.uint64(batch.column("print")[i].as_py() % (1 << 64))).view(np.int64))
                yield pa.RecordBatch.from_arrays([group, node, same("key"), same("print"), low, anchor, parts],
                                                 ["group", "node", "key", "print", "low", "anchor", "bytes"])

    return _looked_up(docs, lists, "inner").select("key", "print", "text", "runs").mapInArrow(
        cut, "group bigint, node bigint, key bigint, print bigint, low int, anchor int, bytes binary")


class Suffixes:
    """The order of suffixes of ``data`` that start at ``at``, by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, at: np.ndarray, length: int):
        self.data, self.at, self.length = data, at, length
        self.hashes = PrefixHashes(data)
        self.whole = self.hashes.of(at, at + length)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at places ``a`` and ``b`` have in common, up to ``length``."""
        same = np.zeros(len(a), np.int64)
        for bit in reversed(range(self.length.bit_length())):
            reach = np.minimum(same + (1 << bit), self.length)
            same = np.where(self.hashes.equal(a + same, b + same, reach - same), reach, same)
        return same

    def compare(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 where suffix ``x`` comes before, equals or comes after suffix ``y``."""
        out = np.zeros(len(x), np.int8)
        for k in range(0, len(x), COMPARED_AT_ONCE):
            own, other = x[k:k + COMPARED_AT_ONCE], y[k:k + COMPARED_AT_ONCE]
            differ = np.flatnonzero(self.whole[own] != self.whole[other])
            a, b = self.at[own[differ]], self.at[other[differ]]
            same = np.minimum(self.common(a, b), self.length - 1)
            out[k + differ] = np.sign(self.data[a + same].astype(np.int16) - self.data[b + same])
        return out

    def merge_sort(self, order: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """``order`` with each bucket of suffixes sorted; buckets begin at ``firsts``.

        All runs of one width are merged at once: a suffix moves on by the number of
        suffixes in the neighbouring run that come before it.
        """
        sizes = np.diff(np.append(firsts, len(order)))
        width = 1
        while (large := sizes > width).any():
            first, size = np.repeat(firsts[large], sizes[large]), np.repeat(sizes[large], sizes[large])
            inside = np.arange(len(first)) - np.repeat(np.cumsum(sizes[large]) - sizes[large], sizes[large])
            right = inside // width % 2 == 1
            start = inside // width * width
            start += np.where(right, -width, width)
            low = np.minimum(start, size)
            high = np.minimum(start + width, size)
            begin, own = low.copy(), order[first + inside]
            while len(open_ := np.flatnonzero(low < high)):
                mid = (low[open_] + high[open_]) // 2
                found = self.compare(order[first[open_] + mid], own[open_])
                before = (found < 0) | ((found == 0) & right[open_])
                low[open_] = np.where(before, mid + 1, low[open_])
                high[open_] = np.where(before, high[open_], mid)
            order[first + inside + (low - begin) - np.where(right, width, 0)] = own
            width *= 2
        return order

    def equal_bytes(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether suffixes ``x`` and ``y`` really have the same first ``length`` bytes.

        Where the pair before, one byte earlier, was the same two texts, only the last byte is new.
        """
        by_place = np.argsort(self.at[x], kind="stable")
        a, b = self.at[x[by_place]], self.at[y[by_place]]
        new = np.ones(len(a), bool)
        new[1:] = (np.diff(a) != 1) | (np.diff(b) != 1)
        place, heads = np.arange(len(a)), np.flatnonzero(new)
        # A wrong byte spoils every pair of the same two texts that holds it: all up to ``until``.
        wrong = self.data[a + self.length - 1] != self.data[b + self.length - 1]
        until = np.where(wrong, place + self.length - 1, -1)
        span = np.arange(self.length)
        for k in range(0, len(heads), CHECKED_AT_ONCE // self.length):
            some = heads[k:k + CHECKED_AT_ONCE // self.length]
            wrong = self.data[a[some, None] + span] != self.data[b[some, None] + span]
            until[some] = np.where(wrong.any(axis=1), some + self.length - 1 - wrong[:, ::-1].argmax(axis=1), -1)
        stops = np.append(heads[1:], len(a)) if len(a) else heads
        until = np.minimum(until, np.repeat(stops, stops - heads) - 1)
        out = np.zeros(len(a), bool)
        out[by_place] = np.maximum.accumulate(until) < place
        return out


def sort_suffixes(contexts: DataFrame, length: int) -> DataFrame:
    """``key``, ``print``, ``low`` and ``high`` of suffixes that equal another of their group over ``length`` bytes."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, SORTED_AT_ONCE):
            data, ends = utf8(batch.column("bytes").cast(pa.large_binary()).view(pa.large_string()))
            counts = np.diff(ends) - length + 1
            row = np.repeat(np.arange(len(counts)), counts)
            begin = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            group = np.searchsorted(starts, np.arange(batch.num_rows), "right")[row]
            low, anchor = batch.column("low").to_numpy(), batch.column("anchor").to_numpy()
            # Equal suffixes have their anchor at the same distance, so only those are put in order.
            gap = (anchor - low)[row] - begin
            order = np.lexsort([gap, group])
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(group[order]) != 0) | (np.diff(gap[order]) != 0)
            suffixes = Suffixes(data, ends[row] + begin, length)
            order = suffixes.merge_sort(order, np.flatnonzero(new))
            x, y = order[:-1], order[1:]
            same = ~new[1:] & (suffixes.whole[x] == suffixes.whole[y])
            x, y = x[same], y[same]
            same = suffixes.equal_bytes(x, y)
            again = np.zeros(len(order), bool)
            again[x[same]] = again[y[same]] = True
            edge = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]])) | np.concatenate([[False], np.diff(row) != 0, [False]]))
            first, last = edge[:-1], edge[1:] - 1
            first, last = (x[again[first]] for x in (first, last)) if len(first) else (first, last)
            rows = pa.array(row[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(rows), batch.column("print").take(rows),
                 *(pa.array((low[row[first]] + begin[x]).astype(np.int32)) for x in (first, last))],
                ["key", "print", "low", "high"])

    return meet(contexts, BLOCK).mapInArrow(sort, "key bigint, print bigint, low int, high int")


def repeated_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """All suffixes whose first ``length`` bytes occur again, as ``low`` to ``high`` by text."""
    runs = find_runs(docs, length).checkpoint()
    one = ["key", "print", "low", "high", "anchor", "after", "before"]
    contexts = runs.groupBy("context", "check").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in one]).checkpoint()
    half = length // 2
    # A context's suffixes after the middle share what follows the anchor, the others what precedes it.
    place = ["key", "print", "anchor", "n"]
    after = contexts.where("after is not null").select(
        F.col("after").alias("group"), *place, F.greatest("low", F.col("anchor") - half).alias("low"), "high")
    before = contexts.where("before is not null").select(
        F.col("before").alias("group"), *place, "low", F.least("high", F.col("anchor") - half - 1).alias("high"))
    sides = after.unionByName(before)
    open_groups = sides.groupBy("group").agg(F.count(F.lit(1)).alias("m"), F.min("n").alias("least")).where("m > 1 and least = 1")
    part = sort_suffixes(cut_contexts(docs, sides.join(open_groups, "group", "left_semi"), length), length)
    whole = runs.join(contexts.where("n > 1").select("context", "check"), ["context", "check"], "left_semi")
    place = ["key", "print", "low", "high"]
    return whole.select(*place).unionByName(part.select(*place))


def without_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and ``kept`` (the other bytes) of every row."""
    ensure_checkpoint_dir(docs.sparkSession)
    text_ = F.coalesce(F.col(text), F.lit(""))
    # The key only tells texts apart, so rows without one may share a number.
    docs = docs.select(F.col(key).alias("id"), F.coalesce(F.col(key).cast("bigint"), F.lit(-1)).alias("key"),
                       F.xxhash64(text_).alias("print"), text_.alias("text"))
    marks = repeated_suffixes(docs.drop("id"), length).groupBy("key", "print").agg(
        F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))

    @arrow_udf("struct<removed: bigint, spans: bigint, kept: binary>")
    def cut(texts: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
        removed, spans, kept = [], [], []
        for value, low, high in zip(texts, lows, highs):
            if not low.is_valid:
                removed.append(0), spans.append(0), kept.append(None)
                continue
            data = np.frombuffer(value.as_py().encode("utf-8", "surrogatepass"), np.uint8)
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, low.values.to_numpy(), 1)
            np.add.at(depth, high.values.to_numpy() + length, -1)
            gone = np.cumsum(depth[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            kept.append(data[~gone].tobytes())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                          ["removed", "spans", "kept"])

    marked = _looked_up(docs, marks, "left")
    sent = F.when(F.col("lows").isNotNull(), F.col("text"))
    return marked.select(F.col("id").alias(key), "text", cut(sent, "lows", "highs").alias("cut")).select(
        key, F.octet_length("text").cast("bigint").alias("n_bytes"), F.col("cut.removed").alias("n_removed"),
        F.col("cut.spans").alias("n_spans"), F.coalesce("cut.kept", F.col("text").cast("binary")).alias("kept"))
