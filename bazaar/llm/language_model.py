"""Log-probabilities of texts under a backoff automaton learned from the corpus.

A text is spelled in bytes: lower-cased words with a space between them and an end sign.
Every context of up to five bytes seen in training is a state. From each state an arc leads
on for every byte seen after it. All other bytes take the failure arc, which pays the state's
backoff weight and drops the oldest byte.

The states grow with the corpus. Frequent ones, few by definition, are sent to every task,
where a text is read once from left to right, carrying the state and adding up logarithms.
Bytes that follow a rarer context are looked up by a join with the table of counts.

Beside it stands a base score, the texts' add-one unigram probability. Its counts of words
are split in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ..workspace import cut_lineage
from .batches import add_columns, cut, sums_between, text_slices, words_of

ORDER = 6
#: Cells of the automaton in each process, 8 bytes each. It holds as many of the most frequent contexts as fit in.
MOST_CELLS = 10_000_000
#: Part of all training tokens from which on a word is sent to every task, so there are at most 4 million of them.
WORD_SHARE = 2.5e-7
#: Ends a text; no UTF-8 text holds this byte.
END = 255
DISCOUNT = 0.75
#: Text that a task counts or scores at a time.
COUNTED_BYTES, SCORED_BYTES = 2 << 20, 4 << 20
#: Symbols that one lane of the traversal reads; a lane inside a text first reads the few symbols before it.
LANE = 512
#: Bytes after rare contexts that are sorted at a time.
LOOKUPS = 1 << 21
#: The last three bytes of a gram's context. Grams that differ in them share no context but those of up to two bytes.
MIDDLE = 0xFFFFFF00


def spell(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts in a row with ``ORDER`` - 1 end signs around each; where a text starts and where its first end sign is."""
    gap = bytes([END]) * (ORDER - 1)
    joined = np.frombuffer(gap + b"".join(x + gap for x in texts.cast(pa.binary()).to_pylist()), np.uint8)
    lengths = pc.binary_length(texts).to_numpy(False).astype(np.int64)
    starts = np.cumsum(lengths + len(gap)) - lengths
    letters = np.arange(256, dtype=np.uint8)
    letters[65:91] += 32
    letters[9:14] = 32
    symbols, bounds = letters[joined], np.stack([starts, starts + lengths])
    for shift, before in ((1, (32, END)), (-1, (END,))):  # spaces that follow a space or start a text, then one that ends it
        near = np.roll(symbols, shift)
        kept = (symbols != 32) | ~np.logical_or.reduce([near == x for x in before])
        symbols, bounds = symbols[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]
    return symbols, bounds[0], bounds[1]


@dataclass(frozen=True)
class Automaton:
    """States in rows, symbol classes in columns: log10 of the probability and the state to go on from.

    Failure arcs are followed when the table is made, not once per text. The last class is padding.
    States from ``longest`` on are contexts of full length.
    """

    classes: np.ndarray
    chances: np.ndarray
    following: np.ndarray
    longest: int


def build_automaton(order: np.ndarray, gram: np.ndarray, n: np.ndarray) -> Automaton:
    """Automaton of counted byte strings ``gram`` of length ``order``, whose contexts (all but the last byte) are the states.

    Probabilities are interpolated with absolute discounting down to an even spread over the 256 symbols, so
    those of all symbols add up to 1 in every state.
    """
    used = np.unique(gram[order == 1]).astype(np.int64)
    other, padding = len(used), len(used) + 1
    classes = np.full(256, other)
    classes[used] = np.arange(len(used))
    contexts = [np.zeros(1, np.int64)] + [np.unique(gram[order == length + 1] >> 8) for length in range(1, ORDER)]
    first = np.cumsum([0] + [len(x) for x in contexts])
    chances, following = np.zeros((first[-1], padding + 1), np.float32), np.zeros((first[-1], padding + 1), np.int32)
    for length, codes in enumerate(contexts):
        own = slice(first[length], first[length + 1])
        mine = order == length + 1
        row, symbol = np.searchsorted(codes, gram[mine] >> 8), classes[gram[mine] & 255]
        total, kinds = np.bincount(row, n[mine], len(codes)), np.bincount(row, minlength=len(codes))
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0).astype(np.float32)[:, None]
        if length:
            fallback = first[length - 1] + np.searchsorted(contexts[length - 1], codes & (1 << 8 * (length - 1)) - 1)
            chances[own], following[own] = weight * chances[fallback], following[fallback]
        else:
            chances[own] = weight / 256
        chances[first[length] + row, symbol] += (n[mine] - DISCOUNT) / total[row]
        if length + 1 < ORDER:
            longer = contexts[length + 1]
            known = np.isin(longer >> 8, codes)
            following[first[length] + np.searchsorted(codes, longer[known] >> 8), classes[longer[known] & 255]] = first[length + 1] + np.flatnonzero(known)
    logs = np.log10(np.maximum(chances, np.finfo(np.float32).tiny, out=chances), out=chances)
    logs[:, padding] = 0
    return Automaton(classes, logs, following, int(first[ORDER - 1]))


def traverse(model: Automaton, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Log10 probability of each text with its end sign, and the strings of ``ORDER`` bytes that it leaves out.

    Those are the ones whose context the automaton does not hold in full length.

    Texts are read side by side, long ones in lanes of ``LANE`` symbols. A state depends on the last ``ORDER`` - 1 symbols
    only, so a lane that reads those first, without counting them, is in the state that the text before it leads to.
    """
    symbols, starts, ends = spell(texts)
    lanes = (ends - starts) // LANE + 1
    owner = np.repeat(np.arange(len(texts)), lanes)
    begin = starts[owner] + LANE * (np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
    sizes = np.minimum(ends[owner] + 1 - begin, LANE)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = begin[order], sizes[order]
    coded = model.classes[symbols].astype(np.int32)
    chances, following, width = model.chances.ravel(), model.following.ravel(), model.chances.shape[1]
    state, total = np.zeros(len(begin), np.int64), np.zeros(len(begin))
    lane, place = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1 - ORDER, sizes[0] if len(sizes) else 0):
        reading = np.searchsorted(-sizes, -step) if step > 0 else len(sizes)
        at = state[:reading] * width + coded[begin[:reading] + step]
        if step >= 0:
            held = state[:reading] >= model.longest
            total[:reading] += np.where(held, chances[at], 0)
            lane.append(np.flatnonzero(~held))
            place.append(begin[lane[-1]] + step)
        state[:reading] = following[at]
    text, place = owner[order][np.concatenate(lane)], np.concatenate(place)
    place = place[np.argsort(text, kind="stable")]
    grams = np.zeros(len(place), np.int64)
    for back in range(ORDER - 1, -1, -1):
        grams = grams << 8 | symbols[place - back]
    ends = np.cumsum(np.bincount(text, minlength=len(texts)))
    return np.bincount(owner[order], total, len(texts)), pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(grams))


def count_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct strings of ``ORDER`` bytes that end in a text's symbol or first end sign, with their counts."""
    symbols, starts, ends = spell(texts)
    codes = np.zeros(len(symbols) - ORDER + 1, np.int64)
    for at in range(ORDER):
        codes = codes << 8 | symbols[at : at + len(codes)]
    change = np.zeros(len(symbols) + 2, np.int8)
    change[starts] += 1
    change[ends + 1] -= 1
    return np.unique(codes[np.cumsum(change, dtype=np.int8)[ORDER - 1 : len(symbols)] > 0], return_counts=True)


def rows_by_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows ``_row`` with lists ``_grams`` into grams ``key`` with the ``rows`` they stand in, once per occurrence."""
    for batch in batches:
        for part in cut(batch, pc.list_value_length(batch["_grams"]), LOOKUPS):
            grams = part["_grams"].flatten().to_numpy(False)
            rows = np.repeat(part["_row"].to_numpy(False), pc.list_value_length(part["_grams"]).to_numpy(False))
            order = np.argsort(grams, kind="stable")
            keys, starts = np.unique(grams[order], return_index=True)
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(grams)), pa.int32()), pa.array(rows[order]))
            yield pa.RecordBatch.from_arrays([pa.array(keys), lists], names=["key", "rows"])


def chances_of(model: Automaton, grams: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Log10 probability of each gram's last byte after the others, as in ``build_automaton``.

    ``grams`` holds every counted one with the same ``MIDDLE`` as another; those to look up have count 0.
    """
    before, last, symbol = (model.classes[grams >> shift & 255] for shift in (16, 8, 0))
    chance = 10.0 ** model.chances[model.following[model.following[0, before], last], symbol]
    for length in range(4, ORDER + 1):
        found, at = np.unique(grams & (1 << 8 * length) - 1, return_inverse=True)
        counts = np.bincount(at, n, len(found))
        _, context = np.unique(found >> 8, return_inverse=True)
        total, kinds = np.bincount(context, counts)[context][at], np.bincount(context, counts > 0)[context][at]
        seen = np.maximum(counts[at] - DISCOUNT, 0) + DISCOUNT * kinds * chance
        chance = np.where(total > 0, seen / np.maximum(total, 1), chance)
    return np.log10(chance)


def hash_words(words: pa.Array) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter((xxh64_intdigest(word) for word in words.to_pylist()), np.uint64, len(words)).view(np.int64)


END_WORD = int(hash_words(pa.array(["\n"]))[0])


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and their summed counts."""
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


@dataclass
class FrequentGrams:
    """Counted byte strings of the frequent contexts. They are much smaller than the automaton, which each process makes from them once."""

    order: np.ndarray
    gram: np.ndarray
    n: np.ndarray

    @cached_property
    def automaton(self) -> Automaton:
        return build_automaton(self.order, self.gram, self.n)


@dataclass(frozen=True)
class LanguageModel:
    """The byte strings of frequent contexts, the counts of all strings of ``ORDER`` bytes and of all words by hash as tables, the frequent words as arrays, and the totals."""

    known: FrequentGrams
    grams: DataFrame
    words: DataFrame
    frequent: tuple[np.ndarray, np.ndarray]
    tokens: int
    distinct: int


def learn_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count words and byte strings over all texts (null counts as empty) and build the automaton.

    Only byte strings of contexts that fit into ``MOST_CELLS`` or have up to two bytes and words above ``WORD_SHARE`` reach the driver.
    Without rows every symbol is equally likely.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {True: ([], []), False: ([], [])}
        for part in text_slices(batches, text, COUNTED_BYTES):
            texts = pc.fill_null(part[text], "")
            codes, words, _ = words_of(pc.ascii_lower(texts))
            hashes, counts = np.append(hash_words(words), END_WORD), np.append(np.bincount(codes, minlength=len(words)), part.num_rows)
            for kind, keys, n in ((True, hashes, counts), (False, *count_grams(texts))):
                found[kind][0].append(keys)
                found[kind][1].append(n)
                if len(found[kind][0]) > 8:
                    found[kind] = tuple([x] for x in merged(*found[kind]))
        for kind, (keys, counts) in found.items():
            if keys:
                keys, counts = merged(keys, counts)
                for at in range(0, len(keys), 1 << 18):
                    rows = slice(at, at + (1 << 18))
                    yield pa.RecordBatch.from_arrays([pa.array([kind] * len(keys[rows])), pa.array(keys[rows]), pa.array(counts[rows])], names=["word", "key", "n"])

    counted = docs.select(text).mapInArrow(count, "word boolean, key long, n long").groupBy("word", "key").agg(F.sum("n").alias("n"))
    counted = cut_lineage(counted, "corpus-counts")
    words, grams = (counted.where(kind).select("key", "n") for kind in ("word", "not word"))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.where(F.col("n") >= tokens * WORD_SHARE).orderBy("key").toArrow()
    orders = F.explode(F.array(*[F.struct(F.lit(o).alias("length"), F.col("key").bitwiseAND((1 << 8 * o) - 1).alias("gram")) for o in range(1, ORDER + 1)]))
    shorter = cut_lineage(grams.select(orders.alias("part"), "n").groupBy("part.length", "part.gram").agg(F.sum("n").alias("n")), "grams")
    context = F.shiftright("gram", 8).alias("context")
    # Contexts by size, so that those that fit in can be told by their counts. One's shorter contexts are at least as frequent.
    contexts = shorter.groupBy("length", context).agg(F.floor(4 * F.log2(F.sum("n"))).alias("size"))
    room = MOST_CELLS // (shorter.where("length = 1").count() + 2)
    least = float("inf")
    for size, count in contexts.where("length > 3").groupBy("size").count().orderBy(F.desc("size")).collect():
        room -= count
        if room < 0:
            break
        least = size
    frequent = contexts.where((F.col("size") >= least) | (F.col("length") <= 3)).drop("size")
    kept = shorter.select("length", "gram", "n", context).join(frequent, ["length", "context"]).select("length", "gram", "n").toArrow()
    known = FrequentGrams(kept["length"].to_numpy().astype(np.int8), kept["gram"].to_numpy(), kept["n"].to_numpy())
    return LanguageModel(known, grams, words, (top["key"].to_numpy(), top["n"].to_numpy()), tokens, distinct)


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to each row.

    Tokens are the lower-cased words and one end; known ones occur in training. Both scores are log10 probabilities
    of the whole text. A null text counts as empty and is scored by its end. Input columns named like a result are replaced.
    """
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    passed = [name for name in docs.columns if name.lower() not in names]
    shared = docs.sparkSession.sparkContext.broadcast((model.known, *model.frequent))
    divisor = np.log10(model.tokens + model.distinct + 1)

    def score(texts: pa.Array) -> list[pa.Array]:
        known_grams, keys, counts = shared.value
        codes, words, starts = words_of(pc.ascii_lower(texts))
        hashes = np.append(hash_words(words), END_WORD)
        at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
        common = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
        known = np.where(common, counts[at] if len(keys) else 0, 0)
        logs = np.where(common, np.log10(known + 1) - divisor, 0)
        rare = ~common[codes]
        tail = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)])[starts], pa.int32()), pa.array(hashes[codes[rare]]))
        logs_read, grams = traverse(known_grams.automaton, texts)
        # An end sign too rare to be listed is one of the words to join.
        ended = logs[-1] if common[-1] else 0.0
        return [
            pa.array(np.diff(starts) + 1),
            pa.array(sums_between(common[codes].astype(np.int64), starts) + int(common[-1])),
            pa.array(sums_between(logs[codes], starts) + ended),
            pa.array(logs_read),
            tail if common[-1] else pa.array([[*x, END_WORD] for x in tail.to_pylist()], pa.list_(pa.int64())),
            grams,
        ]

    fields = [("_tokens", LongType()), ("_known", LongType()), ("_base", DoubleType()), ("_score", DoubleType()), ("_tail", ArrayType(LongType())), ("_grams", ArrayType(LongType()))]
    scored = add_columns(docs.select(*passed, text) if text not in passed else docs.select(*passed), text, StructType([StructField(*x) for x in fields]), score, SCORED_BYTES)
    scored = cut_lineage(scored.drop(text).withColumn("_row", F.monotonically_increasing_id()), "scores")
    tail = scored.select("_row", F.explode("_tail").alias("key")).join(model.words, "key", "left")
    seen = F.coalesce("n", F.lit(0))
    sums = tail.groupBy("_row").agg(F.sum(F.log10(seen + 1) - float(divisor)).alias("_more"), F.count("n").alias("_found"))
    placed = scored.select("_row", "_grams").mapInArrow(rows_by_gram, "key long, rows array<long>")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append((batch["key"].to_numpy(), batch["n"].to_numpy()))
                size += batch.num_rows
            if waiting and (batch is None or size >= LOOKUPS):
                keys, n = (np.concatenate(side) for side in zip(*waiting))
                # The last group may go on in the next batch.
                ready = len(keys) if batch is None else int(np.argmax(keys & MIDDLE == keys[-1] & MIDDLE))
                waiting, size = [(keys[ready:], n[ready:])], len(keys) - ready
                logs = chances_of(shared.value[0].automaton, keys[:ready], n[:ready])
                asked, first = np.unique(keys[:ready][n[:ready] == 0], return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(asked), pa.array(logs[n[:ready] == 0][first])], names=["key", "log"])

    middle = F.col("key").bitwiseAND(MIDDLE)
    asked = model.grams.unionByName(placed.select("key", F.lit(0).cast("long").alias("n"))).repartition(middle).sortWithinPartitions(middle)
    chances = asked.mapInArrow(look_up, "key long, log double")
    rest = placed.join(chances, "key").select(F.explode("rows").alias("_row"), "log").groupBy("_row").agg(F.sum("log").alias("_rest"))
    return scored.join(sums, "_row", "left").join(rest, "_row", "left").select(
        *[name for name in passed if name != text],
        F.col("_tokens").alias("n_tokens"),
        (F.col("_known") + F.coalesce("_found", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_more", F.lit(0.0))).alias("base_score"),
        (F.col("_score") + F.coalesce("_rest", F.lit(0.0))).alias("score"),
    )
