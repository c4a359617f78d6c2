"""Byte-level BPE encoding that reuses chunks shared across documents.

A rolling hash over the last bytes cuts every text where its content says so,
so that passages shared by several documents give the same chunks.  A task
encodes each distinct chunk once and keeps the ids while they fit its memory
bound.

Ids of a chunk are only final between its outermost *breaks*: places where
white space follows a printed character.  The split pattern of the tokenizer
never lets a token span such a place, whatever stands around it.  The text
between the last break of one chunk and the first break of a later one is
encoded anew for each join; a chunk without breaks is joined whole.  So joined
ids always agree with those of the undivided text.

Defined results: a null or empty text has no tokens; repeated rows are encoded
alike; text that spells a special token gets that token's id.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ledgerlens.llm.textbytes import pieces, steps, utf8, window_hashes

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A chunk ends where the hash of the last 32 bytes has this many low zero bits.
CUT_BITS = 10
#: Bytes of chunk text whose ids a task keeps at most.
KEPT_BYTES = 8 << 20
#: Rows encoded or decoded at once; bounds what a task holds besides one batch of its input.
ROWS_AT_ONCE = 500

FIRST_BREAK = re.compile(rb"[!-~](?=[ \n])")


def printed_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printed character."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and vocabulary of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        byte = printed_bytes()
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        words = {i: b for b, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.words = pa.array([words.get(i, b"") for i in range(max(words) + 1)], pa.large_binary())
        self.kept: dict[bytes, tuple[bytes, np.ndarray | None, bytes]] = {}
        self.kept_bytes = 0

    def ids(self, text: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(text.decode("utf-8", "surrogatepass"), allowed_special="all")

    def chunk(self, chunk: bytes) -> tuple[bytes, np.ndarray | None, bytes]:
        """The text before the first break, the ids up to the last break, the text after it."""
        if (known := self.kept.get(chunk)) is not None:
            return known
        first, last = FIRST_BREAK.search(chunk), len(chunk)
        while last > 0 and (last == len(chunk) or not 0x21 <= chunk[last - 1] <= 0x7E):
            last = max(chunk.rfind(b" ", 0, last), chunk.rfind(b"\n", 0, last))
        if first is None or last <= first.end():
            found = (chunk, None, b"")
        else:
            found = (chunk[:first.end()], self.ids(chunk[first.end():last]), chunk[last:])
        if self.kept_bytes > KEPT_BYTES:
            self.kept.clear()
            self.kept_bytes = 0
        self.kept[chunk] = found
        self.kept_bytes += len(chunk)
        return found

    def encode(self, text: bytes, cuts: list[int]) -> list[np.ndarray]:
        """Ids of the text in pieces; ``cuts`` are the chunks' ends."""
        out, join, start = [], b"", 0
        for end in [*cuts, len(text)]:
            head, ids, tail = self.chunk(text[start:end])
            join, start = join + head, end
            if ids is not None:
                out += [self.ids(join), ids]
                join = tail
        return [*out, self.ids(join)] if join else out


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode_texts(texts: pa.Array, bpe: ByteBpe) -> pa.Array:
    """The token ids of each text as a list array."""
    data, ends = utf8(texts)
    parts, counts = [], np.zeros(len(texts) + 1, np.int64)
    for first, last in steps(ends):
        block = data[ends[first]:ends[last]]
        cuts = np.concatenate([
            start + np.flatnonzero((window_hashes(block[start:end], 5) & np.uint64((1 << CUT_BITS) - 1)) == 0) + 32
            for _, _, start, end in pieces(np.array([0, len(block)]), 32)])
        cuts = cuts[(cuts < len(block))]
        cuts = cuts[(block[cuts] & 0xC0) != 0x80]  # never inside a character
        raw, base = block.tobytes(), int(ends[first])
        for row in range(first, last):
            start, end = int(ends[row]) - base, int(ends[row + 1]) - base
            own = cuts[np.searchsorted(cuts, start + 32, "left"):np.searchsorted(cuts, end, "left")]
            found = bpe.encode(raw[start:end], (own - start).tolist()) if end > start else []
            parts += found
            counts[row + 1] = sum(map(len, found))
    ids = np.concatenate(parts).astype(np.int32) if parts else np.zeros(0, np.int32)
    return pa.LargeListArray.from_arrays(pa.array(np.cumsum(counts)), pa.array(ids)).cast(pa.list_(pa.int32()))


def decode_ids(ids: pa.Array, bpe: ByteBpe) -> pa.Array:
    """The text that each list of ids stands for; bytes that are no UTF-8 become U+FFFD."""
    ids = ids.cast(pa.large_list(pa.int32())).fill_null([])
    words = bpe.words.take(ids.flatten())
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    data = words.buffers()[2].to_pybytes() if len(words) else b""
    lists = np.asarray(ids.offsets)
    at = ends[lists - lists[0]]
    return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])], pa.string())


def _added(df: DataFrame, source: str, added: list[StructField], make: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with columns made from column ``source``; columns of the same names are replaced."""
    names = [f.name for f in added]
    kept = [c for c in df.columns if c not in names]
    schema = StructType([df.schema[c] for c in kept] + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                columns = [part.column(c) for c in kept] + make(part.column(source))
                yield pa.RecordBatch.from_arrays(columns, [*kept, *names])

    return df.mapInArrow(run, schema)


def with_token_ids(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "token_ids",
                   decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text``; ``tokenizer`` is the path of a byte-level BPE file.

    ``decoded`` names a further column for the text that these ids stand for, so that
    a round trip takes one pass.
    """
    added = [StructField(name, ArrayType(IntegerType()))]
    if decoded is None:
        return _added(docs, text, added, lambda column: [encode_texts(column, load(tokenizer))])

    def both(column: pa.Array) -> list[pa.Array]:
        ids = encode_texts(column, load(tokenizer))
        return [ids, decode_ids(ids, load(tokenizer))]

    return _added(docs, text, [*added, StructField(decoded, StringType())], both)


def with_decoded_text(docs: DataFrame, tokenizer: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the text that the token ids stand for."""
    return _added(docs, ids, [StructField(name, StringType())], lambda column: [decode_ids(column, load(tokenizer))])
