"""Linking rows within groups of any size.

Rows of one group meet in one task, unless the group is large: then it is dealt
into blocks, and each pair of blocks meets in a task of its own.  No pair of
rows is lost, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Large groups are looked up in a broadcast table up to this many groups, and by a join beyond.
BROADCAST_GROUPS = 100_000


def meet(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` (with ``group`` and ``node``) sorted so that rows that meet are together.

    ``block`` tells apart the meetings of one group, and ``side`` the two blocks of a meeting.
    """
    large = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).checkpoint()
    found = large.count()
    if found:
        blocks = F.coalesce(F.ceil(F.col("n") / most), F.lit(1)).cast("int")
        own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
        pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (
            F.least(F.col("side"), other) * F.col("blocks") + F.greatest(F.col("side"), other)))
        rows = (rows.join(F.broadcast(large) if found <= BROADCAST_GROUPS else large, "group", "left")
                .withColumn("blocks", blocks).withColumn("side", own).withColumn("block", F.explode(pairs))
                .drop("n", "blocks"))
    else:
        rows = rows.withColumn("block", F.lit(0)).withColumn("side", F.lit(0))
    return rows.repartition("group", "block").sortWithinPartitions("group", "block", "node")


def _parts(batch: pa.RecordBatch, starts: np.ndarray, rows: int | None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batch cut between meetings into parts of about ``rows`` rows."""
    stops, first = np.append(starts, batch.num_rows), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(stops, stops[first] + (rows or batch.num_rows), "right")) - 1)
        yield batch.slice(stops[first], stops[last] - stops[first]), starts[first:last] - starts[first]
        first = last


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that end where a meeting ends, and the row numbers where each begins.

    With ``rows``, a batch holds about so many rows at most, or one larger meeting.
    """
    held: list[pa.RecordBatch] = []

    def starts(batch: pa.RecordBatch) -> np.ndarray:
        group, block = batch.column("group").to_numpy(), batch.column("block").to_numpy()
        return np.flatnonzero(np.concatenate([[True], (np.diff(group) != 0) | (np.diff(block) != 0)]))

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        own = starts(batch)
        same = held and last == (batch.column("group")[0], batch.column("block")[0])
        cut = own[-1]
        last = batch.column("group")[-1], batch.column("block")[-1]
        if same and cut == 0:
            held.append(batch)
            continue
        whole = pa.concat_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
        if whole.num_rows:
            yield from _parts(whole, starts(whole), rows)
    if held:
        whole = pa.concat_batches(held)
        yield from _parts(whole, starts(whole), rows)


def spanning_pairs(n: int, near: Callable[[int], np.ndarray], side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links, fewer than ``n``, that connect what all links between ``n`` rows connect.

    ``near(i)`` tells which rows link with row ``i``.  Rows are asked until those not
    asked yet are all connected, as links among them add nothing.  If two blocks meet,
    ``side`` tells each row's, and links within one block are left to its own meeting.
    """
    side = np.zeros(n, np.int8) if side is None else side
    inner = bool((side == side[0]).all())
    label, unasked = np.arange(n), np.ones(n, np.int64)
    apart, out = n, []

    def connect(i: int, rows: np.ndarray) -> None:
        nonlocal apart
        others, first = np.unique(label[rows], return_index=True)
        first, others = first[others != label[i]], others[others != label[i]]
        if not len(others):
            return
        out.extend((i, int(j)) for j in rows[first] if inner or side[i] != side[j])
        joined = np.append(others, label[i])
        apart -= max(0, int((unasked[joined] > 0).sum()) - 1)
        unasked[label[i]] = unasked[joined].sum()
        moved = np.zeros(n, bool)
        moved[others] = True
        label[moved[label]] = label[i]

    def ask(i: int) -> None:
        nonlocal apart
        linked = np.flatnonzero(near(i))
        connect(i, linked[side[linked] == side[i]])
        across = linked[(side[linked] != side[i]) & (label[linked] != label[i])]
        if len(across):
            # What the first row across is linked with in its own block needs no link from here.
            first = int(across[0])
            beside = np.flatnonzero(near(first))
            connect(first, beside[side[beside] == side[first]])
            connect(i, across)
        unasked[label[i]] -= 1
        apart -= int(unasked[label[i]] == 0)

    best = max({0, n // 3, 2 * n // 3}, key=lambda i: near(i).sum())
    ask(best)
    for i in range(n):
        if apart <= 1:
            break
        # Rows connected with the first centre can wait: the others find all links with them.
        if i != best and label[i] != label[best]:
            ask(i)
    return out
