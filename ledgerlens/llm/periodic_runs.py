"""Stretches of words that repeat with a fixed period, such as looping output or copied lines.

A run is a stretch with smallest period ``q`` (words ``q`` apart are identical) that
no neighbouring word extends, at least ``shortest`` words and ``repeats`` periods long.

1. Within a run every sequence of ``shortest // 3`` words occurs again nearby.  Only
   stretches of a text where that holds can contain runs, and all else is skipped.
2. Each such stretch gets a suffix automaton.  Its suffix links form a tree, in which
   the path from a prefix to the root holds all endings of that prefix.
3. Word by word, the path of the prefix is accessed as in a link-cut tree: its nodes
   fall into segments that share their last occurrence, and then all take the new one.
   An ending that is at least as long as the distance to its last occurrence is a
   square, which reaches back as far as the segment's longest ending.  The same
   square at each next word makes the run.

Defined results: null, empty and blank texts have no words and no runs; repeated
rows have the same runs; overlapping runs are all returned.  A task holds about 1 kB
for each word of one such stretch, besides the texts of one step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerlens.llm.shingles import mixed
from ledgerlens.llm.textbytes import steps, utf8

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state (0 is the root), and the state of each prefix."""
    link, length, following, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        new = len(link)
        link.append(0)
        length.append(length[last] + 1)
        following.append({})
        at = last
        while at >= 0 and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at >= 0:
            found = following[at][word]
            if length[found] == length[at] + 1:
                link[new] = found
            else:
                split = len(link)
                link.append(link[found])
                length.append(length[at] + 1)
                following.append(dict(following[found]))
                link[found] = link[new] = split
                while at >= 0 and following[at].get(word) == found:
                    following[at][word] = split
                    at = link[at]
        last = new
        prefixes.append(new)
    return link, length, prefixes


class LastOccurrences:
    """The tree of suffix links as paths of nodes with one last occurrence.

    Each path is a splay tree ordered by depth.  ``seen`` is kept at its top alone, so
    that a whole path takes a new occurrence at once.
    """

    def __init__(self, link: list[int], length: list[int]):
        self.length = [0, *length]  # nodes are numbered from 1, and 0 is none
        self.up = [0, *(x + 1 for x in link)]
        self.left, self.right, self.seen = ([0] * len(self.up) for _ in range(3))

    def raise_(self, x: int) -> None:
        """Rotate ``x`` to the top of its path's tree."""
        up, left, right = self.up, self.left, self.right
        top = x
        while (p := up[top]) and (left[p] == top or right[p] == top):
            top = p
        if top == x:
            return
        seen = self.seen[top]
        above = up[top]
        while (p := up[x]) != above:
            g = up[p]
            if g != above and (left[g] == p) == (left[p] == x):
                self._rotate(p)
            elif g != above:
                self._rotate(x)
            self._rotate(x)
        self.seen[x] = seen

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            below = left[p] = right[x]
            right[x] = p
        else:
            below = right[p] = left[x]
            left[x] = p
        if below:
            up[below] = p
        up[x], up[p] = g, x
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x

    def access(self, node: int, end: int) -> Iterator[tuple[int, int]]:
        """Last occurrence and longest length of each segment from ``node`` to the root; all then end at ``end``."""
        below, x = 0, node + 1
        while x:
            self.raise_(x)
            seen = self.seen[x]
            if cut := self.right[x]:
                self.seen[cut] = seen
            self.right[x] = below
            if seen:
                yield seen, self.length[x]
            below, x = x, self.up[x]
        self.seen[below] = end


def runs_of(words: list[int], shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a sequence of words, by start and period."""
    link, length, prefixes = suffix_automaton(words)
    tree = LastOccurrences(link, length)
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes, 1):
        for seen, longest in tree.access(state, end):
            if end - seen <= longest:
                ends[seen - longest, end - seen] = end
    return sorted((start, end - start, period) for (start, period), end in ends.items()
                  if end - start >= max(shortest, repeats * period))


def stretches_with_repeats(codes: np.ndarray, text: np.ndarray, shortest: int, repeats: int) -> list[tuple[int, int]]:
    """Stretches of words outside which there are no runs; ``text`` tells each word's text.

    With at least 3 periods and ``shortest`` words, every ``shortest // 3`` words of a run
    occur again one period before or after.
    """
    width = max(1, shortest // 3)
    count = len(codes) - width + 1
    if count < 1:
        return []
    spread = mixed(codes.astype(np.uint64) + np.uint64(1))
    grams = mixed(text[:count].astype(np.uint64))
    for k in range(width):
        grams = mixed(grams ^ spread[k:k + count])
    order = np.argsort(grams, kind="stable")
    gap = np.where(grams[order[1:]] == grams[order[:-1]], np.diff(order), len(codes))
    near = np.full(count, len(codes))
    near[order[1:]] = gap
    near[order[:-1]] = np.minimum(near[order[:-1]], gap)
    near[text[:count] != text[width - 1:]] = len(codes)
    found, waiting = [], [(0, count, len(codes) - 1)]
    while waiting:
        first, last, most = waiting.pop()
        fits = np.concatenate([[False], near[first:last] <= most, [False]])
        edge = first + np.flatnonzero(fits[1:] != fits[:-1])
        for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
            size = b - a + width - 1
            if size < shortest:
                continue
            # The longest period that fits shrinks with the stretch, which may break it up further.
            if (near[a:b] > size // repeats).any():
                waiting.append((a, b, size // repeats))
            else:
                found.append((a, a + size))
    return sorted(found)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, end to end, and where each text's begin."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "").cast(pa.large_string())))
    words, ends = lists.flatten(), np.asarray(lists.offsets).astype(np.int64)
    some = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    return words.filter(pa.array(some)), np.concatenate([[0], np.cumsum(some)])[ends - ends[0]]


def find_runs(texts: pa.Array, shortest: int, repeats: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without all repeated periods, joined by blanks."""
    words, begins = _split(texts)
    codes = np.asarray(words.dictionary_encode().indices).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(begins))
    own: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
    gone = np.zeros(len(codes) + 1, np.int64)
    for first, last in stretches_with_repeats(codes, text, shortest, repeats):
        row = int(text[first])
        for start, length, period in runs_of(codes[first:last].tolist(), shortest, repeats):
            start += first
            own[row].append({"start": start - int(begins[row]), "length": length, "period": period})
            gone[start + period] += 1
            gone[start + length] -= 1
    kept = np.cumsum(gone[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[begins]
    lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.filter(pa.array(kept)).cast(pa.string()))
    kind = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN]))
    return pa.array(own, kind), pc.binary_join(lists, " ")


def periodic_runs(docs: DataFrame, shortest: int = 24, repeats: int = 3, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``key``, ``runs`` (by start and period; words count from 0) and ``collapsed`` of every row.

    ``collapsed`` is the text with only the first period of each run.
    """
    if shortest < 3 or repeats < 3:
        raise ValueError("a run must have at least 3 words and 3 periods")
    schema = StructType([docs.schema[key], StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, ends = utf8(batch.column(1))
            for first, last in steps(ends):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part.column(0), *find_runs(part.column(1), shortest, repeats)],
                                                 [key, "runs", "collapsed"])

    return docs.select(key, text).mapInArrow(run, schema)
