"""Vectors packed into matrices, so that blocks of rows travel and meet as single rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACK = "key bigint, place double, ids binary, vectors binary, extra binary"
_NAMES = ["key", "place", "ids", "vectors", "extra"]


def usable(vector: str) -> Column:
    """Whether the vector is there, has components, and all of them are finite numbers."""
    bad = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def pack(vectors: DataFrame, width: int, rows: int, kind: type = np.float64) -> DataFrame:
    """Each partition's rows, in order, as packs of up to ``rows``.

    ``vectors`` has ``id``, ``vector`` (doubles; shorter ones are filled with zeros up
    to ``width``, stored as ``kind``), ``extra`` (a double per row) and ``place`` (a pack
    takes its first row's).  Packs get keys of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def out(parts: list[tuple]) -> pa.RecordBatch:
            ids, matrix, extra, place = (np.concatenate(x) for x in zip(*parts))
            row = [0, float(place[0]), ids.tobytes(), matrix.tobytes(), extra.tobytes()]
            types = [pa.int64(), pa.float64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], _NAMES)

        for batch in batches:
            own = batch.column("vector")
            sizes = np.diff(np.asarray(own.offsets))
            matrix = np.zeros((len(own), width), kind)
            matrix[np.arange(width) < sizes[:, None]] = own.flatten().to_numpy(zero_copy_only=False)
            columns = [batch.column("id").to_numpy(), matrix, batch.column("extra").to_numpy(),
                       batch.column("place").to_numpy()]
            start = 0
            while start < len(own):
                end = min(len(own), start + rows - sum(len(x[0]) for x in held))
                held.append(tuple(x[start:end] for x in columns))
                start = end
                if sum(len(x[0]) for x in held) == rows:
                    yield out(held)
                    held = []
        if held:
            yield out(held)

    return vectors.select("id", "vector", "extra", "place").mapInArrow(run, PACK).withColumn(
        "key", F.monotonically_increasing_id())


def unpack(row: dict, kind: type = np.float64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, matrix and extra numbers of a pack."""
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["vectors"], kind).reshape(len(ids), -1), np.frombuffer(row["extra"])


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of links between ``a`` and ``b``, as few as connect the same nodes: each to its group's smallest."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], low)  # a group's root moves with any of its members
        np.minimum.at(new, label[y], low)
        new = new[new]
        if (new == label).all():
            return nodes[label != np.arange(len(nodes))], nodes[label[label != np.arange(len(nodes))]]
        label = new[label]
