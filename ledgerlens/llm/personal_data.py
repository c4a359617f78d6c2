"""Finding and masking personal data: e-mail and IP addresses, card and phone numbers.

Patterns with arithmetic checks give the certain spans.  A character tagger
(bidirectional LSTM with CRF transitions) adds spans that only look like the
labelled ones, such as card numbers with a wrong digit.  It learns from spans
labelled in the corpus itself, then reads overlapping windows of every text;
their scores are averaged and decoded as one sequence, so that a span on a
window's edge comes out once.

Every kind of span holds a digit or an at sign, so only windows with one are
read; no span can lie elsewhere.

Defined results: a null or empty text has no spans; an added span that touches
a certain one is dropped; repeated rows get the same spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.char_tagger import CharTagger, char_codes

KINDS = ["email", "ip", "card", "phone"]
#: Characters in a window, and from one window's start to the next.
WINDOW, STRIDE = 96, 48
#: Labelled windows used for training, chosen by hash from about TRAIN_TEXTS texts of the whole corpus.
TRAIN_WINDOWS = 3000
TRAIN_TEXTS = 100_000
TRAIN_STEPS = 200
#: Windows tagged at once; bounds a task's memory.
TAGGED_AT_ONCE = 2048
#: Digits that an added span of each kind must hold.
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 7}

CLUE = r"[0-9@]"
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match never starts within a run of digits, because the one before it took the run.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SPANS = "array<struct<kind: string, start: int, end: int, certain: boolean>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                 ("certain", pa.bool_())]))


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        x = int(d) * (1 + i % 2)
        total += x - 9 * (x > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str, check_cards: bool = True) -> list[tuple[str, int, int]]:
    """Spans of all kinds by pattern, in order of kind and start.

    Matches of a kind are leftmost and do not overlap; those that fail their
    check are dropped, not tried again.
    """
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            found.append(("email", start, m.end()))
            free = m.end()
        at = text.find("@", at + 1)
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() <= 40 else ""
        if 16 <= len(digits) <= 19 and (not check_cards or luhn(digits)):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _windows(codes: np.ndarray) -> np.ndarray:
    """Numbers of the windows that hold a digit or an at sign."""
    clues = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64)) // STRIDE
    return np.unique(np.concatenate([clues, np.maximum(clues - 1, 0)]))


def _cut(codes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The characters of the windows as rows; zeros follow the text's end."""
    codes = np.concatenate([codes, np.zeros(WINDOW, codes.dtype)])
    return codes[windows[:, None] * STRIDE + np.arange(WINDOW)]


def fit_tagger(docs: DataFrame, text: str = "text") -> CharTagger:
    """A tagger trained on at most ``TRAIN_WINDOWS`` different labelled windows of the corpus.

    Hashes choose the texts they come from, so what reaches the driver does not grow with the corpus.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, tags = [], []
            for value in batch.column(0).to_pylist():
                own = char_codes(value)
                marks = np.zeros(len(own), np.uint8)
                for kind, start, end in pattern_spans(value, check_cards=False):
                    marks[start:end] = 1 + KINDS.index(kind)
                windows = _windows(own)
                codes += [x.tobytes() for x in _cut(own.astype(np.uint8), windows)]
                tags += [x.tobytes() for x in _cut(marks, windows)]
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(tags, pa.binary())],
                                             ["codes", "tags"])

    one_in = max(1, docs.count() // TRAIN_TEXTS)
    chosen = docs.select(text).where(F.pmod(F.xxhash64(text), F.lit(one_in)) == 0).where(F.col(text).rlike(CLUE))
    rows = (chosen.mapInArrow(label, "codes binary, tags binary").distinct()
            .orderBy(F.xxhash64("codes"), "codes", "tags").limit(TRAIN_WINDOWS).collect())
    shaped = lambda k: np.frombuffer(b"".join(r[k] for r in rows), np.uint8).reshape(-1, WINDOW).astype(np.int32)
    tagger = CharTagger(1 + len(KINDS))
    tagger.train(shaped(0), shaped(1), TRAIN_STEPS if rows else 0)
    return tagger


def _runs(tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(tag, start, end) of the stretches of equal tags other than 0."""
    edges = np.flatnonzero(np.diff(tags)) + 1
    for start, end in zip([0, *edges], [*edges, len(tags)]):
        if tags[start]:
            yield int(tags[start]), int(start), int(end)


def added_spans(texts: list[str], tagger: CharTagger) -> list[list[tuple[str, int, int]]]:
    """What the tagger finds in each text."""
    of, numbers, rows = [], [], []
    for i, text in enumerate(texts):
        codes = char_codes(text)
        windows = _windows(codes)
        of.append(np.full(len(windows), i))
        numbers.append(windows)
        rows.append(_cut(codes, windows))
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    if not sum(map(len, of)):
        return out
    of, numbers, rows = map(np.concatenate, (of, numbers, rows))
    weight = np.minimum(np.arange(WINDOW) + 1, WINDOW - np.arange(WINDOW)).astype(np.float32)[:, None]
    # Windows in a row make a run; its characters' scores are the weighted means over windows.
    new = np.concatenate([[True], (np.diff(of) != 0) | (np.diff(numbers) != 1)])
    firsts = np.flatnonzero(new)
    run = np.cumsum(new) - 1
    spot = (np.arange(len(of)) - firsts[run]) * STRIDE
    sizes = (np.diff(np.append(firsts, len(of))) - 1) * STRIDE + WINDOW
    begins = np.concatenate([[0], np.cumsum(sizes)])
    scores = np.zeros((begins[-1], tagger.tags), np.float32)
    total = np.zeros((begins[-1], 1), np.float32)
    for k in range(0, len(of), TAGGED_AT_ONCE):
        found = tagger.emissions(rows[k:k + TAGGED_AT_ONCE])
        for j in range(found.shape[1]):
            at = begins[run[k + j]] + spot[k + j]
            scores[at:at + WINDOW] += found[:, j] * weight
            total[at:at + WINDOW] += weight
    scores /= total
    tags = tagger.best_tags([scores[a:b] for a, b in zip(begins[:-1], begins[1:])])
    for first, own in zip(firsts, tags):
        text, base = texts[of[first]], int(numbers[first]) * STRIDE
        for tag, start, end in _runs(own[:len(text) - base]):
            kind, start, end = KINDS[tag - 1], base + start, base + end
            keep = "(+" if kind == "phone" else ""
            while start < end and not (text[start].isalnum() or text[start] in keep):
                start += 1
            while end > start and not text[end - 1].isalnum():
                end -= 1
            digits = len(_digits(text[start:end]))
            if digits >= LEAST_DIGITS[kind] and (kind != "email" or "@" in text[start:end]):
                out[of[first]].append((kind, start, end))
    return out


def find_spans(texts: list[str], tagger: CharTagger) -> list[list[dict]]:
    """Certain and added spans of each text, in order of kind and start."""
    out = []
    for text, more in zip(texts, added_spans(texts, tagger)):
        certain = pattern_spans(text)
        taken = np.array([x[1:] for x in certain], np.int64).reshape(-1, 2)
        spans = [(*x, True) for x in certain] + [
            (kind, a, b, False) for kind, a, b in more if not ((taken[:, 0] < b) & (taken[:, 1] > a)).any()]
        spans.sort(key=lambda x: (KINDS.index(x[0]), x[1]))
        out.append([dict(zip(("kind", "start", "end", "certain"), x)) for x in spans])
    return out


def _with_clue(text: Column) -> Column:
    """Null instead of a text without digit or at sign, so that it isn't sent to Python."""
    return F.when(text.rlike(CLUE), text)


def personal_spans(text: Column, tagger: CharTagger) -> Column:
    """The spans of each text, in code points; ``certain`` ones come from patterns."""

    @arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[]] * len(texts)
        rows = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
        for k in range(0, len(rows), 256):
            own = rows[k:k + 256]
            for row, found in zip(own, find_spans(texts.take(pa.array(own)).to_pylist(), tagger)):
                out[row] = found
        return pa.array(out, _SPAN_TYPE)

    return spans(_with_clue(text))


def masked(text: Column, tagger: CharTagger) -> Column:
    """The text with the kind, in capitals and brackets, in place of each span; null stays null."""

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out: list[str | None] = [None] * len(texts)
        rows = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
        for k in range(0, len(rows), 256):
            own = rows[k:k + 256]
            values = texts.take(pa.array(own)).to_pylist()
            for row, value, found in zip(own, values, find_spans(values, tagger)):
                parts, end = [], 0
                for x in sorted(found, key=lambda x: (x["start"], -x["end"])):
                    if x["start"] >= end:
                        parts += [value[end:x["start"]], f"[{x['kind'].upper()}]"]
                    end = max(end, x["end"])
                out[row] = "".join([*parts, value[end:]])
        return pa.array(out, pa.string())

    return F.coalesce(mask(_with_clue(text)), text)
