"""All pairs of embeddings within a cosine threshold, by dual traversal of cover trees.

On vectors of length 1 a cosine is a distance.  A bounded sample gives the top
of a tree, a net of far-apart centres; every vector goes below its nearest.
Packs of vectors with like distances to one centre are stored once, and tasks read
them in pairs of parts, so disk use grows with the input, not with the meetings.  Two
packs meet only where the triangle inequality allows a pair.  In a task, each pack
carries on as a cover tree whose levels halve the covering radius; pairs of
nodes are dropped once their centres are further apart than both radii and the
threshold allow, and what remains is compared exactly.

Equal vectors are compared once and counted.  Of the links in a block, only as
many leave the task as keep its groups connected, with the number of links per
vector; groups are then joined over all blocks.

Defined results: vectors that are null, empty, zero, or hold null or non-finite
components link with nothing; shorter vectors count as filled with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from ledgerlens.functions.graph import connected_components
from ledgerlens.llm.vector_packs import pack, spanning_links, unpack, usable
from ledgerlens.session import ensure_checkpoint_dir

#: The sample that the top level is built from, and its centres at most.
SAMPLE, CENTRES = 2048, 64
PACK_ROWS = 2048
#: Packs in one stored part; a task compares two parts.
TASK_PACKS = 8
PACKED = ["key", "ids", "vectors", "extra"]
#: Nodes with so few vectors, or whose vectors don't gather around fewer centres, stay whole.
LEAF, GATHERED = 128, 0.25


def net(points: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` points, each the furthest from those before it."""
    chosen, far = [0], np.full(len(points), np.inf)
    while len(chosen) < min(most, len(points)):
        far = np.minimum(far, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        if far.max() <= 1e-12:
            break
        chosen.append(int(far.argmax()))
    return points[chosen]


class Node:
    """Rows of a pack under one centre, all within its radius."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.points, self.rows = points, rows
        self.centre = points[rows].mean(axis=0)
        self.radius = float(np.sqrt(((points[rows] - self.centre) ** 2).sum(axis=1).max()))
        self.below: list[Node] | None = None

    def children(self) -> list[Node]:
        """Nodes of about half the radius, made when first asked for; none if the vectors don't gather."""
        if self.below is None:
            self.below, left = [], self.rows
            most = len(left) * GATHERED
            while len(self.rows) > LEAF and len(left):
                near = ((self.points[left] - self.points[left[0]]) ** 2).sum(axis=1) <= (self.radius / 2) ** 2
                self.below.append(Node(self.points, left[near]))
                left = left[~near]
                if len(self.below) + (len(left) > 0) * (len(self.below) > 8) * len(left) / 4 > most:
                    self.below = []
                    break
        return self.below


def close_pairs(a: Node, b: Node, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` whose cosine is at least ``cosine``; a pair within one node comes twice."""
    reach = np.sqrt(2 - 2 * cosine) + 1e-9
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        if np.sqrt(((a.centre - b.centre) ** 2).sum()) > a.radius + b.radius + reach:
            continue
        first, second = (a, b) if a.radius >= b.radius else (b, a)
        if parts := first.children():
            todo += [(x, b) if first is a else (a, x) for x in parts]
        elif parts := second.children():
            todo += [(a, x) if second is b else (x, b) for x in parts]
        else:
            i, j = np.nonzero(a.points[a.rows] @ b.points[b.rows].T >= cosine)
            if len(i):
                yield a.rows[i], b.rows[j]


def _links(home: tuple, other: tuple, same: bool, cosine: float) -> pa.RecordBatch | None:
    """Per vector of two packs: how many rows it links with, and one link towards its group's smallest."""
    pairs = list(close_pairs(home[3], other[3], cosine))
    if not pairs:
        return None
    i, j = (np.concatenate(x) for x in zip(*pairs))
    if same:
        i, j = i[i != j], j[i != j]
    a, b = home[0][i], other[0][j]
    ids = np.concatenate([a] if same else [a, b])
    n = np.concatenate([other[2][j]] if same else [other[2][j], home[2][i]])
    who, at = np.unique(ids, return_inverse=True)
    to = who.copy()
    members, smallest = spanning_links(a, b)
    to[np.searchsorted(who, members)] = smallest
    return pa.RecordBatch.from_arrays(
        [pa.array(who), pa.array(to), pa.array(np.bincount(at, n, len(who)).astype(np.int64))], ["id", "to", "n"])


def units(matrix: np.ndarray) -> np.ndarray:
    """Rows in double precision, brought to length 1; scaled first, so that squares neither vanish nor overflow."""
    matrix = matrix.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix ** 2).sum(axis=1, keepdims=True))


def directions(vectors: pa.Array) -> pa.Array:
    """Two hashes that vectors of equal direction share; nulls for those without one."""
    bounds, numbers = np.asarray(vectors.offsets) - vectors.offsets[0].as_py(), vectors.flatten().to_numpy()
    hashes = []
    for start, end in zip(bounds, bounds[1:]):
        own = numbers[None, start:end]
        hashes.append(np.frombuffer(blake2b((units(own) + 0.0).tobytes(), digest_size=16).digest(), np.int64).tolist()
                      if own.any() else [None, None])
    return pa.StructArray.from_arrays([pa.array([h[k] for h in hashes], pa.int64()) for k in (0, 1)], ["h1", "h2"])


def linked_vectors(rows: DataFrame, cosine: float, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links`` (other rows linked directly) and ``component_id`` (smallest id reachable) of every row."""
    ensure_checkpoint_dir(rows.sparkSession)
    single = rows.schema[vector].dataType.elementType == T.FloatType()
    kind = np.float32 if single else np.float64  # vectors are stored no wider than they came
    given = F.col(vector) if single else F.col(vector).cast("array<double>")
    hashed = (rows.select(F.col(key).cast("bigint").alias("id"), F.when(usable(vector), given).alias("given"))
              .withColumn("direction", F.when(F.col("id").isNotNull(), arrow_udf(directions, "struct<h1: bigint, h2: bigint>")("given")))
              .select("id", "given", F.col("direction.h1").isNotNull().alias("there"), "direction.h1", "direction.h2"))
    every = hashed.drop("given").checkpoint()
    unique = every.where("there").groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).checkpoint()

    chosen = F.broadcast(unique.orderBy("h1", "h2").limit(SAMPLE).select("id", "h1", "h2"))
    sample = (hashed.where("there").join(chosen, ["id", "h1", "h2"]).dropDuplicates(["h1", "h2"])
              .orderBy("h1", "h2").select("given").collect())
    width = hashed.where("there").agg(F.max(F.size("given"))).first()[0] or 1
    filled = np.zeros((len(sample), width))
    for i, row in enumerate(sample):
        filled[i, :len(row["given"])] = row["given"]
    centres = net(units(filled), CENTRES) if len(sample) else filled

    @arrow_udf("struct<cell: int, far: double>")
    def nearest(vectors: pa.Array) -> pa.Array:
        matrix = np.zeros((len(vectors), width))
        matrix[np.arange(width) < np.diff(np.asarray(vectors.offsets))[:, None]] = vectors.flatten().to_numpy()
        matrix = units(matrix)
        square = np.maximum((matrix ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * matrix @ centres.T, 0)
        return pa.StructArray.from_arrays([pa.array(square.argmin(axis=1).astype(np.int32)),
                                           pa.array(np.sqrt(square.min(axis=1)))], ["cell", "far"])

    # A pack's place is its centre's number, with the distance (at most 2) as the fraction.
    placed = (hashed.where("there").groupBy("h1", "h2")
              .agg(F.min("id").alias("id"), F.count(F.lit(1)).cast("double").alias("extra"), F.first("given").alias("vector"))
              .withColumn("at", nearest("vector"))
              .select("id", "vector", "extra", (F.col("at.cell") + F.col("at.far") / 4).alias("place")))
    parts = -(-unique.count() // (PACK_ROWS * TASK_PACKS)) or 1
    packs = pack(placed.repartitionByRange(parts, "place", "id").sortWithinPartitions("place", "id"), width, PACK_ROWS, kind)

    def opened(row: dict) -> tuple:
        ids, matrix, n = unpack(row, kind)
        matrix = units(matrix)
        return ids, matrix, n, Node(matrix, np.arange(len(ids)))

    # A ball around all of a pack tells which others may hold a partner.
    def with_balls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                ball = opened(one.to_pylist()[0])[3]
                yield pa.RecordBatch.from_arrays(
                    [*one.select(PACKED).columns, pa.array([ball.centre.tolist()]), pa.array([ball.radius])],
                    [*PACKED, "centre", "radius"])

    packs = packs.mapInArrow(with_balls, "key bigint, ids binary, vectors binary, extra binary, "
                                         "centre array<double>, radius double").checkpoint()

    # Every task reads two parts of the stored packs, so that nothing is copied for each meeting.
    home, other = (packs.select(*[F.col(c).alias(f"{side}_{c}") for c in packs.columns]) for side in ("home", "other"))
    gap = F.sqrt(F.aggregate(F.zip_with("home_centre", "other_centre", lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                             lambda total, x: total + x))
    near = gap <= F.col("home_radius") + F.col("other_radius") + float(np.sqrt(2 - 2 * cosine) + 1e-9)
    meeting = (home.hint("shuffle_replicate_nl").join(other, (F.col("other_key") >= F.col("home_key")) & near)
               .select(*[f"{side}_{c}" for side in ("home", "other") for c in PACKED]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple] = {}  # the packs of the task's two parts
        for batch in batches:
            for i in range(batch.num_rows):
                pair = []
                for side in ("home", "other"):
                    number = batch.column(f"{side}_key")[i].as_py()
                    if number not in held:
                        held[number] = opened({c: batch.column(f"{side}_{c}")[i].as_py() for c in PACKED})
                    pair.append(held[number])
                if (found := _links(*pair, pair[0] is pair[1], cosine)) is not None:
                    yield found

    found = meeting.mapInArrow(compare, "id bigint, to bigint, n bigint").checkpoint()
    counts = found.groupBy("id").agg(F.sum("n").alias("others"))
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("to").alias("dst")))
    classes = (unique.join(counts, "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("h1", "h2", F.coalesce("label", "id").alias("label"),
                       (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links")))
    joined = every.join(classes.withColumn("there", F.lit(True)), ["there", "h1", "h2"], "left")
    return joined.select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"),
                         F.coalesce("label", "id").alias("component_id"))
