"""Languages of a text as a mixture, estimated from letter trigrams.

Each trigram of a text is taken as drawn from one of the languages seen in
training. Expectation-maximisation estimates how much of the text each language
accounts for. A language joins a text's set only if the likelihood gains more
than the penalty for one more proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from .batches import add_columns, text_slices

BUCKETS = 1 << 15
UNKNOWN = "und"
#: Letters A-Z of either case are 1 to 26, other ASCII characters 0; bytes of other letters follow.
SYMBOLS = np.zeros(256, np.uint32)
SYMBOLS[97:123] = SYMBOLS[65:91] = np.arange(1, 27)
SYMBOLS[128:] = np.arange(27, 155)


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages and, in a row for each, the probability of every trigram bucket."""

    languages: list[str]
    chances: np.ndarray


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each trigram of the padded texts in a row, and where each text's trigrams start (two fewer than bytes)."""
    padded = pc.binary_join_element_wise(" ", texts, " ", "")
    offsets = np.frombuffer(padded.buffers()[1], np.int32)[padded.offset : padded.offset + len(padded) + 1].astype(np.int64)
    codes = SYMBOLS[np.frombuffer(padded.buffers()[2], np.uint8)[: offsets[-1]]] if len(texts) else np.zeros(2, np.uint32)
    return (codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:]) % BUCKETS, offsets


def distinct_counts(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that occur, with how often."""
    counts = np.bincount(grams)
    found = np.flatnonzero(counts > 0)
    return found, counts[found]


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count the trigrams of every text with a known language.

    Rows without a text or language are passed over. The counts that reach the
    driver are at most 32,768 per language, whatever the number of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in text_slices(batches, text):
            grams, starts = trigrams(part[text])
            for name, start, end in zip(part[language].to_pylist(), starts, starts[1:] - 2):
                counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                counts[name] += np.bincount(grams[start:end], minlength=BUCKETS)
        for name, found in counts.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(found[seen])],
                names=["language", "bucket", "n"],
            )

    known = docs.select(text, language).where(F.col(text).isNotNull() & F.col(language).isNotNull())
    rows = known.mapInArrow(count, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(rows["language"].unique())
    counts = np.full((BUCKETS, len(names)), 0.5)
    counts[rows["bucket"], np.searchsorted(names, rows["language"])] += rows["n"]
    return LanguageModel(names, np.ascontiguousarray((counts / counts.sum(0)).T, np.float32))


def fit_shares(chances: np.ndarray, counts: np.ndarray, starts: np.ndarray, allowed: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text by expectation-maximisation, and the texts' log-likelihood.

    ``chances`` and ``allowed`` have a row per language. The trigrams of text i are the
    columns of ``chances`` from ``starts[i]`` on; every text has at least one.
    """
    lengths = np.diff(np.append(starts, len(counts)))
    total = np.add.reduceat(counts, starts)
    shares = (allowed / allowed.sum(0)).astype(np.float32)
    for _ in range(steps):
        joint = chances * np.repeat(shares, lengths, axis=1)
        joint *= counts / joint.sum(0)
        shares = np.add.reduceat(joint, starts, axis=1) / total
    mixed = (chances * np.repeat(shares, lengths, axis=1)).sum(0)
    return shares, np.add.reduceat(counts * np.log(mixed), starts)


def choose_languages(chances: np.ndarray, counts: np.ndarray, starts: np.ndarray, penalty: float, steps: int) -> np.ndarray:
    """Shares of the chosen languages, a row per text, 0 for the others."""
    languages, texts = len(chances), np.arange(len(starts))
    rough, _ = fit_shares(chances, counts, starts, np.ones((languages, len(texts))), steps)
    alone = np.add.reduceat(np.log(chances) * counts, starts, axis=1)
    best = alone.argmax(0)
    shares, likelihood = np.eye(languages, dtype=np.float32)[best], alone.max(0)
    rough[best, texts] = 2
    order = np.argsort(-rough, axis=0, kind="stable")
    cost = penalty * np.log(np.add.reduceat(counts, starts) + 1)
    lengths, growing = np.diff(np.append(starts, len(counts))), texts
    for size in range(2, languages + 1):
        rows = np.repeat(np.isin(texts, growing), lengths)
        allowed = np.zeros((languages, len(growing)))
        np.put_along_axis(allowed, order[:size, growing], 1, 0)
        begins = np.cumsum(lengths[growing]) - lengths[growing]
        wider, found = fit_shares(chances[:, rows], counts[rows], begins, allowed, steps)
        better = found > likelihood[growing] + cost[growing]
        growing = growing[better]
        shares[growing], likelihood[growing] = wider.T[better], found[better]
        if not len(growing):
            break
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 3.0, steps: int = 6) -> DataFrame:
    """Add ``lang_pred`` (largest share), ``score`` (that share), ``languages`` and ``shares`` (the chosen set).

    Only the text decides. A text that is null, has no letter, or meets a model
    without languages gets ``und``, score 0 and an empty set. Equal shares go to the
    language that comes first in the alphabet. ``penalty`` times the logarithm of the
    number of trigrams is what a further language has to gain.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(texts: pa.Array) -> list[pa.Array]:
        names, chances = np.array(shared.value.languages, object), shared.value.chances
        shares = np.zeros((len(texts), len(names)), np.float32)
        usable = np.flatnonzero(pc.match_substring_regex(texts, r"\pL").to_numpy(False)) if len(names) else []
        if len(usable):
            grams, starts = trigrams(texts)
            kept, found = zip(*(distinct_counts(grams[starts[i] : starts[i + 1] - 2]) for i in usable))
            counts = np.concatenate(found).astype(np.float32)
            begins = np.cumsum([0] + [len(k) for k in kept[:-1]])
            shares[usable] = choose_languages(chances[:, np.concatenate(kept)], counts, begins, penalty, steps)
        order = np.argsort(-shares, axis=1, kind="stable")
        ranked = np.take_along_axis(shares, order, 1)
        sizes = (ranked > 0).sum(1)
        bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        languages = pa.array(names[order[ranked > 0]] if len(names) else [], pa.string())
        firsts = [names[row[0]] if size else UNKNOWN for row, size in zip(order, sizes)]
        return [
            pa.array(firsts, pa.string()),
            pa.array(np.minimum(ranked[:, 0], 1) if len(names) else np.zeros(len(texts)), pa.float64()),
            pa.ListArray.from_arrays(bounds, languages),
            pa.ListArray.from_arrays(bounds, pa.array(ranked[ranked > 0], pa.float64())),
        ]

    added = StructType(
        [
            StructField("lang_pred", StringType()),
            StructField("score", DoubleType()),
            StructField("languages", ArrayType(StringType())),
            StructField("shares", ArrayType(DoubleType())),
        ]
    )
    return add_columns(docs, text, added, identified, limit=2 << 20)
