"""Byte-level BPE encoding in which each distinct word of the corpus is encoded once.

1. Every text is split into words (pre-tokens) by the tokenizer's pattern.  Texts of a
   few megabytes make a block: its distinct words, and for each position the number of
   the word there.
2. The blocks' words are dealt into buckets by their hash.  All blocks' words of a bucket
   meet in one task, which encodes each distinct one once.  Their ids go back to the
   blocks.
3. A block's texts are put together again by position.  This moves a word once per block,
   however often it occurs, so that no common word fills a task.

The texts are split once for their words and once for the positions, which costs less than
storing both.  So ``docs`` must give the same rows in the same order twice, as stored tables
do; a block that differs stops the job.

Decoding looks every id up in the table of token bytes, whose size the vocabulary
sets; each task holds it.

Defined results: null and empty texts have no ids; repeated rows are encoded alike; text
that spells a special token is ordinary text; ids outside the vocabulary stand for no
bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from ledgerlens.llm.shingles import mixed, powers
from ledgerlens.llm.textbytes import steps, utf8
from ledgerlens.llm.token_encoding import SPLIT

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Texts of more characters are split into so many words at a time.
LONG_TEXT, WORDS_AT_ONCE = 1 << 20, 1 << 16
#: Distinct words of a bucket whose ids a task keeps at most; beyond, it starts anew and encodes some again.
KEPT_WORDS = 1 << 18


@lru_cache(maxsize=2)
def _ranks(table: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in table.splitlines() if line)}


@lru_cache(maxsize=2)
def _encoder(table: bytes) -> tiktoken.Encoding:
    """An encoder that takes any text as one word."""
    return tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=_ranks(table), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(table: bytes) -> pa.Array:
    """The bytes of each id; the last entry stands for all unknown ids."""
    known = {rank: token for token, rank in _ranks(table).items()}
    return pa.array([known.get(i, b"") for i in range(max(known, default=-1) + 2)], pa.large_binary())


def decoded(ids: pa.Array, table: bytes) -> pa.Array:
    """The bytes that each list of ids stands for."""
    tokens, lists = _token_bytes(table), pc.fill_null(ids, []).cast(pa.large_list(pa.int64()))
    own = np.asarray(lists.flatten())
    words = tokens.take(pa.array(np.where((own < 0) | (own >= len(tokens)), len(tokens) - 1, own)))
    ends = np.frombuffer(words.buffers()[1], np.int64)[:len(words) + 1] if len(words) else np.zeros(1, np.int64)
    at = ends[np.asarray(lists.offsets) - lists.offsets[0].as_py()]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(at.tobytes()), words.buffers()[2]]).cast(pa.binary())


def _read(path: str) -> bytes:
    """The rank file; it travels with the tasks, so that only the driver needs the path."""
    with open(path, "rb") as f:
        return f.read()


def split_words(texts: pa.Array, pattern: regex.Pattern) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, end to end, and how many each text has."""
    parts, counts = [pa.array([], pa.string())], []
    for text in pc.fill_null(texts, "").to_pylist():
        lists = [pattern.findall(text)] if len(text) <= LONG_TEXT else batched(
            (x[0] for x in pattern.finditer(text)), WORDS_AT_ONCE)
        own = [pa.array(words, pa.string()) for words in lists]
        parts += own
        counts.append(sum(map(len, own)))
    return pa.concat_arrays(parts), np.array(counts, np.int32)


def packed(values: pa.Array) -> bytes:
    """Strings or lists as compressed bytes."""
    batch, sink = pa.record_batch([values], ["x"]), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.Array:
    return pa.ipc.open_stream(data).read_next_batch().column(0)


def _buckets_of(words: pa.Array, buckets: int) -> np.ndarray:
    """The bucket of each word, by a hash of its bytes."""
    data, ends = utf8(words)
    up, down = powers(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * up[:-1], dtype=np.uint64)])
    return (mixed((sums[ends[1:]] - sums[ends[:-1]]) * down[ends[:-1]]) % np.uint64(buckets)).astype(np.int64)


class WordBlock:
    """The words of some texts by bucket, and by position.

    ``codes`` tells which word stands at each position, the commonest being 0, and
    ``places`` where each of them is among the ``words``.
    """

    def __init__(self, texts: pa.Array, pattern: regex.Pattern, buckets: int):
        found, self.counts = split_words(texts, pattern)
        found = found.dictionary_encode()
        bucket = _buckets_of(found.dictionary, buckets)
        order = np.argsort(bucket, kind="stable")
        place, rank = np.empty((2, len(order)), np.uint32)
        place[order] = np.arange(len(order))
        indices = np.asarray(found.indices)
        common = np.argsort(-np.bincount(indices, minlength=len(order)), kind="stable")
        rank[common] = np.arange(len(order))
        self.codes, self.places = rank[indices], place[common]
        words, ends = found.dictionary.take(pa.array(order)), np.searchsorted(bucket[order], np.arange(buckets + 1))
        self.words = [packed(words.slice(a, b - a)) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        self.checks = np.array([crc32(x) for x in self.words], np.uint32)


def _by_block(docs: DataFrame, pattern: str, buckets: int, columns: dict[str, DataType],
              make: Callable[[pa.RecordBatch, WordBlock], list[pa.Array]]) -> DataFrame:
    """One row per block with the columns that ``make`` returns, and the number of the ``block``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = regex.compile(pattern)
        for batch in batches:
            _, ends = utf8(batch.column(1))
            for first, last in steps(ends, BLOCK_BYTES):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(make(part, WordBlock(part.column(1), compiled, buckets)), list(columns))

    schema = StructType([StructField(name, kind) for name, kind in columns.items()])
    return docs.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id())


def packed_numbers(values: np.ndarray) -> bytes:
    """32-bit numbers by their first bytes, second bytes and so on, which compresses small ones well."""
    return packed(pa.array(values.view(np.uint8).reshape(-1, 4).T.ravel()))


def unpacked_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(unpacked(data).to_numpy().reshape(4, -1).T).view(np.uint32).ravel()


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def encoded_buckets(words: DataFrame, table: bytes) -> DataFrame:
    """``block``, ``bucket``, ``ids`` and ``check`` of each block's words; those of a bucket meet in one task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known, last = _encoder(table), {}, None
        for batch in batches:
            ids, checks = [], []
            for bucket, data in zip(batch.column("bucket").to_pylist(), batch.column("words").to_pylist()):
                own = unpacked(data).to_pylist()
                if bucket != last or len(known) > KEPT_WORDS:
                    known, last = {}, bucket
                for word in own:
                    if word not in known:
                        known[word] = encoder.encode_ordinary(word)
                ids.append(packed(pa.array([known[word] for word in own], pa.list_(pa.uint32()))))
                checks.append(crc32(data))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("bucket"), pa.array(ids, pa.binary()), pa.array(checks, pa.int64())],
                                             ["block", "bucket", "ids", "check"])

    return words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode, "block bigint, bucket int, ids binary, check bigint")


def with_word_ids(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text",
                  pattern: str = SPLIT, decode: bool = False) -> DataFrame:
    """``key`` and ``token_ids`` of every row; ``ranks`` is the path of a file of tokens and their ranks.

    ``decode`` adds the bytes that the ids stand for as ``decoded``, in the same pass.
    """
    table, kind = _read(ranks), docs.schema[key]
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(key, text)
    words = _by_block(docs, pattern, buckets, {"words": ArrayType(BinaryType())},
                      lambda _, block: [_one_list(pa.array(block.words, pa.binary()))])
    back = (encoded_buckets(words.select("block", F.posexplode("words").alias("bucket", "words")), table)
            .groupBy("block").agg(F.collect_list(F.struct("bucket", "ids", "check")).alias("found")))
    places = _by_block(
        docs, pattern, buckets, {"keys": ArrayType(kind.dataType), "counts": BinaryType(), "codes": BinaryType(),
                                 "places": BinaryType(), "checks": BinaryType()},
        lambda rows, block: [_one_list(rows.column(0)), *(pa.array([x], pa.binary()) for x in (
            block.counts.tobytes(), packed_numbers(block.codes), packed_numbers(block.places), block.checks.tobytes()))])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = sorted(batch.column("found")[i].as_py() or [], key=lambda x: x["bucket"])
                if [x["check"] for x in found] != np.frombuffer(batch.column("checks")[i].as_py(), np.uint32).tolist():
                    raise ValueError("the texts changed between two readings; write them to a table first")
                of_word = pa.concat_arrays([unpacked(x["ids"]) for x in found])
                codes, places = (unpacked_numbers(batch.column(x)[i].as_py()) for x in ("codes", "places"))
                ids = of_word.take(pa.array(places[codes]))
                counts = np.frombuffer(batch.column("counts")[i].as_py(), np.int32)
                ends = np.asarray(ids.offsets)[np.concatenate([[0], np.cumsum(counts)])]
                lists = pa.ListArray.from_arrays(pa.array(ends - ends[0]), ids.flatten().cast(pa.int32()))
                columns = [batch.column("keys").slice(i, 1).flatten(), lists]
                yield pa.RecordBatch.from_arrays(columns + [decoded(lists, table)] * decode, schema.names)

    schema = StructType([kind, StructField("token_ids", ArrayType(IntegerType()))]
                        + [StructField("decoded", BinaryType())] * decode)
    return places.join(back, "block", "left").mapInArrow(assemble, schema)


def with_decoded_bytes(encoded: DataFrame, ranks: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that each row's ids stand for; a column called ``name`` is replaced."""
    table = _read(ranks)
    kept = [c for c in encoded.columns if c != name]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), decoded(batch.column(ids), table)], [*kept, name])

    return encoded.mapInArrow(decode, StructType([encoded.schema[c] for c in kept] + [StructField(name, BinaryType())]))
