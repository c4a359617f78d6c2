"""Exact search for the vectors with the highest inner products.

Queries are dealt into packs, and every pack's task sees all vectors by
descending length.  A vector can add no more than the product of the lengths,
so a query is finished once that bound is below its k-th best score.  For the
others, a partial sum over the leading coordinates after a rotation to the
singular vectors, plus the product of the lengths that remain, bounds the score
(Cauchy-Schwarz); only vectors whose bound reaches the k-th best are scored in
full.

Components are rounded down to multiples of ``1 / scale``, so scores are whole
numbers and ties are exact.

Defined results: vectors that are null, empty, or hold null or non-finite
components take no part; shorter vectors count as filled with zeros; rows that
repeat both id and vector are one; an id is never its own partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.vector_packs import pack, unpack, usable
from ledgerlens.session import ensure_checkpoint_dir

QUERY_ROWS, PACK_ROWS = 256, 2048
#: Leading coordinates of the partial sums.
LEADING = 16
#: Whole numbers in doubles are exact below this.
EXACT = float(1 << 53)


def singular_vectors(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all rows, from their summed outer products."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            own = batch.column(0)
            matrix = np.zeros((len(own), width))
            matrix[np.arange(width) < np.diff(np.asarray(own.offsets))[:, None]] = own.flatten().to_numpy()
            total += matrix.T @ matrix
        at = np.arange(width * width, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "x"])

    sums = vectors.select("vector").mapInArrow(moments, "at int, x double").groupBy("at").agg(F.sum("x").alias("x"))
    total = np.zeros(width * width)
    for row in sums.collect():  # width squared numbers
        total[row["at"]] = row["x"]
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


class TopScores:
    """The k best partners so far of each query in a pack."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.vectors, self.k, self.rotation = ids, vectors, k, rotation[:, :LEADING]
        self.length = np.sqrt((vectors ** 2).sum(axis=1))
        self.lead = vectors @ self.rotation
        self.rest = np.sqrt(np.maximum(self.length ** 2 - (self.lead ** 2).sum(axis=1), 0))
        self.least = np.full(len(ids), -np.inf)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)

    def see(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        slack = 1e-9 * self.length * lengths.max() + 1e-6
        live = np.flatnonzero(self.length * lengths.max() + slack >= self.least)
        if not len(live):
            return
        lead = vectors @ self.rotation
        rest = np.sqrt(np.maximum(lengths ** 2 - (lead ** 2).sum(axis=1), 0))
        bound = self.lead[live] @ lead.T + self.rest[live, None] * rest
        open_ = bound + slack[live, None] >= self.least[live, None]
        open_ &= self.ids[live, None] != ids
        live, open_ = live[open_.any(axis=1)], open_[open_.any(axis=1)]
        if not len(live):
            return
        some = np.flatnonzero(open_.any(axis=0))
        kind = np.float64 if (self.length.max() * lengths.max()) < EXACT else np.int64
        scores = self.vectors[live].astype(kind) @ vectors[some].astype(kind).T
        for row, own, seen in zip(live, scores, open_[:, some]):
            at = np.flatnonzero(seen & (own >= self.least[row]))
            if len(at) > self.k:
                at = at[own[at] >= np.partition(own[at], len(at) - self.k)[len(at) - self.k]]
            found = np.concatenate([self.best[row][0], own[at].astype(np.int64)])
            whose = np.concatenate([self.best[row][1], ids[some[at]]])
            order = np.lexsort([whose, -found])[:self.k]
            self.best[row] = found[order], whose[order]
            if len(order) == self.k:
                self.least[row] = found[order[-1]]

    def batch(self) -> pa.RecordBatch:
        counts = [len(x[0]) for x in self.best]
        columns = [np.repeat(self.ids, counts), np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in counts]),
                   np.concatenate([x[1] for x in self.best]), np.concatenate([x[0] for x in self.best])]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query", "rank", "id", "score"])


def top_partners(rows: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding",
                 scale: int = 256) -> DataFrame:
    """``query``, ``rank``, ``id`` and ``score`` of each query's ``k`` best other rows; ties go to smaller ids."""
    ensure_checkpoint_dir(rows.sparkSession)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    vectors = (rows.where(usable(vector) & F.col(key).isNotNull())
               .select(F.col(key).cast("bigint").alias("id"), whole.alias("vector"), is_query.alias("asks")).distinct()
               .withColumn("extra", length).withColumn("place", -F.col("extra")).checkpoint())
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return vectors.select(F.col("id").alias("query"), F.lit(1).alias("rank"), "id", F.lit(0).cast("bigint").alias("score"))
    rotation = singular_vectors(vectors, width)
    queries = pack(vectors.where("asks"), width, QUERY_ROWS).checkpoint()
    order = ["place", "id"]
    packs = pack(vectors.repartitionByRange(*order).sortWithinPartitions(*order), width, PACK_ROWS)
    numbers = [r["key"] for r in queries.select("key").collect()]  # one number per pack of queries
    sent = packs.withColumn("key", F.explode(F.lit(numbers).cast("array<bigint>")))
    meeting = (queries.withColumn("place", F.lit(float("-inf"))).unionByName(sent)
               .repartition("key").sortWithinPartitions("key", "place"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("place", "ids", "vectors", "extra")}
                ids, matrix, lengths = unpack(row)
                if row["place"] == -np.inf:
                    if top:
                        yield top.batch()
                    top = TopScores(ids, matrix, rotation, k)
                else:
                    top.see(ids, matrix, lengths)
        if top:
            yield top.batch()

    return meeting.mapInArrow(search, "query bigint, rank int, id bigint, score bigint")
