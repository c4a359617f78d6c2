"""Language identification that allows for texts in several languages.

Training counts hashed letter trigrams of every labelled text, per language.
For a new text, the likelihood of each short stretch under each language comes
from these counts, and expectation-maximisation finds the proportions of
languages that explain all stretches best.  Of the sets made of the one, two,
... most frequent languages, the one with the highest likelihood less a penalty
for each further language is the text's language set.

Defined results: a text that is null or has no letter is ``und`` with score 0
and no languages, and so is every text if nothing was labelled; equal
proportions go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlens.llm.textbytes import STEP_BYTES, pieces, steps, utf8

UNKNOWN = "und"
#: Trigrams are hashed to this many values; the model has so many numbers per language.
GRAMS = 1 << 16
#: Bytes of text that are taken to be in one language.
STRETCH = 64
EM_STEPS = 12
#: How far a further language must raise the log-likelihood, times the log of the text's stretches.
PENALTY = 3.0

RESULT = "struct<lang: string, score: double, languages: array<string>>"

_MIX = np.random.default_rng(7).integers(0, GRAMS, (3, 256), np.uint16)
for _b in range(128):  # letters in either case are alike, and so is all else in ASCII
    _MIX[:, _b] = _MIX[:, ord(chr(_b).lower()) if chr(_b).isalpha() else 32]


def gram_codes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashed trigram that starts at each byte; GRAMS where it would leave its text."""
    codes = np.full(len(data), GRAMS, np.int32)
    if len(data) > 2:
        codes[:-2] = _MIX[0][data[:-2]] ^ _MIX[1][data[1:-1]] ^ _MIX[2][data[2:]]
    for back in (1, 2):
        last = ends[1:] - back
        codes[last[last >= ends[:-1]]] = GRAMS
    return codes


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of trigrams; one row per language, a last column of zeros."""

    languages: list[str]
    table: np.ndarray


def gram_counts(labelled: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each trigram occurs in the texts of each language (``lang``, ``gram``, ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            data, ends = utf8(batch.column(0))
            of_row = np.asarray(langs.indices)
            for first, last, start, end in pieces(ends, 3):
                own = np.clip(ends[first:last + 1], start, end)
                codes = gram_codes(data[start:end], own - start)
                of_byte = np.repeat(of_row[first:last], np.diff(own))
                for k in np.unique(of_row[first:last]):
                    n = np.bincount(codes[of_byte == k], minlength=GRAMS + 1)[:GRAMS]
                    name = langs.dictionary[int(k)].as_py()
                    found[name] = found[name] + n if name in found else n
        for name, n in found.items():
            grams = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int32)),
                 pa.array(n[grams].astype(np.int64))], ["lang", "gram", "n"])

    parts = labelled.select(F.col(text), F.col(lang)).where(f"`{lang}` is not null and `{text}` is not null")
    return (parts.mapInArrow(count, "lang string, gram int, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model of the labelled texts, all of which are counted.

    The driver receives at most ``GRAMS`` numbers per language.
    """
    counts = gram_counts(labelled, text, lang).toArrow()
    names = sorted(set(counts.column("lang").to_pylist()))
    table = np.zeros((len(names), GRAMS + 1), np.float64)
    if names:
        row = pc.index_in(counts.column("lang"), pa.array(names)).to_numpy()
        table[row, counts.column("gram").to_numpy()] = counts.column("n").to_numpy()
        table[:, :GRAMS] += 0.5
        table[:, :GRAMS] /= table[:, :GRAMS].sum(axis=1, keepdims=True)
        table[:, :GRAMS] = np.log(table[:, :GRAMS])
        table[:, GRAMS] = 0
    return LanguageModel(names, table.astype(np.float32))


def _mixture(seen: np.ndarray, weight: np.ndarray, firsts: np.ndarray, of: np.ndarray,
             rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions per text from likelihoods per stretch, and their log-likelihood."""
    for left in range(rounds, -1, -1):
        joint = seen * weight[of]
        total = joint.sum(axis=1, keepdims=True) + 1e-300
        if not left:
            return weight, np.add.reduceat(np.log(total[:, 0]), firsts)
        weight = np.add.reduceat(joint / total, firsts)
        weight /= weight.sum(axis=1, keepdims=True)


def identify(data: np.ndarray, ends: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Per text, all with at least a byte: proportions, and which languages are in the set."""
    sizes = np.diff(ends)
    parts = -(-sizes // STRETCH)
    firsts = np.concatenate([[0], np.cumsum(parts)[:-1]])
    of = np.repeat(np.arange(len(sizes)), parts)
    starts = ends[of] + (np.arange(len(of)) - firsts[of]) * STRETCH
    logs = np.empty((len(starts), len(model.languages)))
    at, bounds = 0, np.append(starts, len(data))
    while at < len(starts):
        until = max(at + 1, int(np.searchsorted(bounds, bounds[at] + STEP_BYTES, "right")) - 1)
        begin, end = bounds[at], bounds[until]
        seen_to = min(end + 2, len(data))
        codes = gram_codes(data[begin:seen_to], np.unique(np.clip(ends, begin, seen_to)) - begin)[:end - begin]
        for k, row in enumerate(model.table):
            logs[at:until, k] = np.add.reduceat(row[codes], starts[at:until] - begin, dtype=np.float64)
        at = until
    seen = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -600))
    count = len(model.languages)
    weight, _ = _mixture(seen, np.full((len(sizes), count), 1 / count), firsts, of, EM_STEPS)
    rank = np.argsort(np.argsort(-weight, axis=1, kind="stable"), axis=1, kind="stable")
    best = np.full(len(sizes), -np.inf)
    chosen, share = np.zeros_like(weight, bool), weight.copy()
    for k in range(1, count + 1):
        # No log-likelihood is above 0, so from here on no text's set can get better.
        if (-PENALTY * k * np.log(parts + 1) < best).all():
            break
        among = rank < k
        own = np.where(among, weight + 1e-12, 0)
        own, likelihood = _mixture(seen, own / own.sum(axis=1, keepdims=True), firsts, of, 2 if k > 1 else 0)
        score = likelihood - PENALTY * k * np.log(parts + 1)
        better = score > best
        best = np.where(better, score, best)
        chosen, share = np.where(better[:, None], among, chosen), np.where(better[:, None], own, share)
    return share, chosen


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (its proportion, 0 to 1) and ``languages`` (the set)."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("languages", pa.list_(pa.string()))])

    @arrow_udf(RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        out = [{"lang": UNKNOWN, "score": 0.0, "languages": []}] * len(texts)
        if model.languages and lettered.any():
            rows = np.flatnonzero(lettered)
            data, ends = utf8(texts.take(pa.array(rows)))
            for first, last in steps(ends):
                own = ends[first:last + 1]
                share, chosen = identify(data[own[0]:own[-1]], own - own[0], model)
                top = share.argmax(axis=1)
                for i, row in enumerate(rows[first:last]):
                    out[row] = {"lang": model.languages[top[i]], "score": min(1.0, float(share[i, top[i]])),
                                "languages": [model.languages[j] for j in np.flatnonzero(chosen[i])]}
        return pa.array(out, kind)

    return predict(text)
