"""Sampled segmentations of text into SentencePiece pieces, and back to the text.

All ways to cut a word into vocabulary pieces form a lattice. Forward filtering adds
up the weights of all paths to each position; backward sampling then walks from the
end and picks each piece by its share. The draw depends on the row's key, so a row
gets the same pieces whenever and wherever it is computed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from .batches import cut, text_slices
from .token_counts import SPACE, pre_tokens, processor, read_model

#: Path weights start anew from 1 after this many characters of a word, or after as many as the longest piece has, so that they stay in range.
STRETCH = 32
LOW = 160
#: Shares of pieces are whole numbers of this, so that sums don't depend on what else is in a slice.
PARTS = 1 << 30
SLICE_BYTES = 4 << 20
SLICE_PIECES = 1 << 18
#: Characters of the distinct words whose lattices are held at a time.
LATTICE_CHARACTERS = 1 << 17


@dataclass(frozen=True)
class Lattice:
    """Vocabulary as a trie: a code for each of its ``characters`` (by code point), a table of the next state for the lowest characters, ``keys`` (state, character) in
    order with the ``states`` they lead to for all, and each state's piece; -1 stands for none."""

    codes: np.ndarray
    characters: np.ndarray
    table: np.ndarray
    keys: np.ndarray
    states: np.ndarray
    pieces: np.ndarray
    weights: np.ndarray
    spelled: list[bytes]
    longest: int

    def next_states(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        found = self.table[states, np.minimum(codes, LOW - 1)]
        rare = np.flatnonzero(codes >= LOW - 1)
        key = states[rare].astype(np.int64) * len(self.characters) + codes[rare]
        hit = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found[rare] = np.where(self.keys[hit] == key, self.states[hit], -1)
        return found


@lru_cache(maxsize=2)
def spellings(model: bytes) -> list[bytes]:
    """The text of each of a model's pieces."""
    vocabulary = processor(model)
    names = [vocabulary.id_to_piece(i).replace(SPACE, " ") for i in range(vocabulary.get_piece_size())]
    return [bytes([int(x[3:5], 16)]) if vocabulary.is_byte(i) else x.encode() for i, x in enumerate(names)]


@lru_cache(maxsize=2)
def lattice(model: bytes, smoothness: float) -> Lattice:
    """Trie and weights of a model's pieces.

    A piece of merge rank r has the Zipf weight 1 / (r + 1), scaled and raised to ``smoothness``.
    """
    vocabulary = processor(model)
    size = vocabulary.get_piece_size()
    names = [vocabulary.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
    plain = [i for i in range(size) if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))]
    characters = np.unique(np.array([ord(c) for i in plain for c in names[i]], np.uint32))
    states: dict[str, int] = {"": 0}
    for i in plain:
        for end in range(1, len(names[i]) + 1):
            states.setdefault(names[i][:end], len(states))
    pieces = np.full(len(states), -1, np.int32)
    pieces[[states[names[i]] for i in plain]] = plain
    edges = sorted((states[x[:-1]] * len(characters) + int(np.searchsorted(characters, ord(x[-1]))), to) for x, to in states.items() if x)
    rank = np.clip([-vocabulary.get_score(i) for i in range(size)], 0, size)
    lengths = np.array([len(x) for x in names])
    weights = np.exp(smoothness * (3 * lengths - np.log(rank + 1) - np.log(np.log(size))))
    keys, to = np.array(edges).T
    state, code = np.divmod(keys, len(characters))
    table = np.full((len(states), LOW), -1, np.int32)
    table[state[code < LOW - 1], code[code < LOW - 1]] = to[code < LOW - 1]
    codes = np.full(0x110000, -1, np.int32)
    codes[characters] = np.arange(len(characters))
    return Lattice(codes, characters, table, keys, to, pieces, weights, spellings(model), int(lengths[plain].max()))


def uniform(seeds: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that depend only on a row's seed and a counter (SplitMix64)."""
    x = seeds + (counters.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(11)).astype(np.float64) / (1 << 53)


class SampledPaths:
    """Lattices of distinct words, filtered forward and ready for sampling.

    An edge is a piece between two character positions of the joined words. Characters outside the
    vocabulary have one edge each, numbered behind the pieces by code point.
    """

    def __init__(self, words: pa.Array, table: Lattice):
        joined = np.frombuffer("".join(f" {x}" for x in words.to_pylist()).encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(words).to_numpy(False).astype(np.int64) + 1
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        stretch = max(STRETCH, table.longest)
        place = (np.arange(len(joined)) - np.repeat(self.starts, lengths)).astype(np.int32)
        room = np.repeat(lengths, lengths) - place
        code = table.codes[joined]
        unknown = code < 0
        at = np.flatnonzero(~unknown).astype(np.int32)
        state = np.zeros(len(at), np.int32)
        begins, sizes, pieces = [np.flatnonzero(unknown)], [np.ones(unknown.sum(), np.int16)], [len(table.weights) + joined[unknown]]
        for size in range(1, table.longest + 1):
            state = table.next_states(state, code[at + (size - 1)])
            at, state = at[state >= 0], state[state >= 0]
            piece = table.pieces[state]
            begins.append(at[piece >= 0])
            sizes.append(np.full(len(begins[-1]), size, np.int16))
            pieces.append(piece[piece >= 0])
            more = room[at] > size
            more[more] &= ~unknown[at[more] + size]
            at, state = at[more], state[more]
            if not len(at):
                break
        begin, size, piece = (np.concatenate(x).astype(np.int32) for x in (begins, sizes, pieces))
        step = begin + size - 1  # last character of the edge
        order = np.argsort((place[step].astype(np.int64) * len(joined) + step) * (table.longest + 1) + size)
        begin, piece, step = begin[order], piece[order], step[order]
        weight = np.append(table.weights, 1.0)[np.minimum(piece, len(table.weights))]
        total = np.ones(len(joined) + 1)  # of all paths to a position, counted from the start of its stretch, where it is 1
        fresh = place % stretch == 0
        rounds = np.append(np.flatnonzero(np.diff(place[step], prepend=-1)), len(step)).tolist()
        for low, high in zip(rounds, rounds[1:]):
            before = np.where(fresh[begin[low:high]], 1.0, total[begin[low:high]])
            last = place[step[low]]
            if last >= stretch:  # edges from the stretch before are counted from the start of this one
                entered = place[begin[low:high]] < last - last % stretch
                before[entered] /= total[step[low:high][entered] - last % stretch]
            weight[low:high] *= before
            heads = np.flatnonzero(np.diff(step[low:high], prepend=-1))
            total[step[low:high][heads] + 1] = np.add.reduceat(weight[low:high], heads)
        self.first = np.zeros(len(joined) + 1, np.int64)
        heads = np.flatnonzero(np.diff(step, prepend=-1))
        self.first[step[heads] + 1] = heads
        self.last = np.zeros(len(joined) + 1, np.int64)
        self.last[step[heads] + 1] = np.append(heads[1:], len(step)) - 1
        self.begin, self.piece = begin, piece
        self.upto = np.cumsum((weight / total[step + 1] * PARTS).astype(np.int64))

    def sample(self, words: np.ndarray, seeds: np.ndarray, counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of each word occurrence in a row, drawn from the end backwards, and how many each has."""
        left, taken, drawn = np.argsort(words), [], []  # words in order, for neighbouring look-ups
        position = self.ends[words[left]]
        counts = np.zeros(len(words), np.int64)
        while len(left):
            first, last = self.first[position], self.last[position]
            below = np.where(first > 0, self.upto[first - 1], 0)
            chance = (uniform(seeds[left], counters[left] * 4096 + counts[left]) * PARTS).astype(np.int64)
            edge = np.where(first == last, first, np.clip(np.searchsorted(self.upto, below + chance, "right"), first, last))
            taken.append(left)
            drawn.append(self.piece[edge])
            counts[left] += 1
            more = self.begin[edge] > self.starts[words[left]]
            left, position = left[more], self.begin[edge][more]
        ends, pieces = np.cumsum(counts), np.zeros(counts.sum(), np.int32)
        for back, (who, piece) in enumerate(zip(taken, drawn)):
            pieces[ends[who] - 1 - back] = piece
        return pieces, counts


def sample_words(words: pa.DictionaryArray, seeds: np.ndarray, counters: np.ndarray, table: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all words in a row and how many each has. Lattices are made once per distinct word, a bounded number at a time."""
    codes, distinct = words.indices.to_numpy(False), words.dictionary
    sizes = np.cumsum(pc.utf8_length(distinct).to_numpy(False).astype(np.int64) + 1)
    cuts = np.unique(np.append(np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, LATTICE_CHARACTERS)), len(distinct)))
    order = np.argsort(codes, kind="stable")
    bounds = np.searchsorted(codes[order], cuts)
    counts, drawn = np.zeros(len(codes), np.int32), []
    for first, last, low, high in zip(cuts, cuts[1:], bounds, bounds[1:]):
        who = order[low:high]
        pieces, counts[who] = SampledPaths(distinct.slice(first, last - first), table).sample(codes[who] - first, seeds[who], counters[who])
        drawn.append(pieces)
    starts = np.cumsum(counts) - counts
    result = np.zeros(counts.sum(), np.int32)
    for low, high, pieces in zip(bounds, bounds[1:], drawn):
        own = counts[order[low:high]]
        result[np.repeat(starts[order[low:high]] - np.cumsum(own) + own, own) + np.arange(len(pieces))] = pieces
    return result, counts


def spell_unknown(pieces: np.ndarray, owners: np.ndarray, table: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters outside the vocabulary by the pieces of their bytes."""
    size = len(table.weights)
    odd = np.flatnonzero(pieces >= size)
    if not len(odd):
        return pieces, owners
    byte_piece = {x: i for i, x in reversed(list(enumerate(table.spelled[:259])))}
    spelled = {p: [byte_piece[bytes([b])] for b in chr(p - size).encode()] for p in np.unique(pieces[odd]).tolist()}
    repeats = np.ones(len(pieces), np.int64)
    repeats[odd] = [len(spelled[p]) for p in pieces[odd].tolist()]
    wide = np.repeat(pieces, repeats)
    wide[np.repeat(pieces >= size, repeats)] = [b for p in pieces[odd].tolist() for b in spelled[p]]
    return wide, np.repeat(owners, repeats)


def encode_sampled(docs: DataFrame, model_path: str, key: str | Column = "doc_id", text: str = "text", smoothness: float = 0.5) -> DataFrame:
    """Add ``pieces``, a segmentation of each whole text drawn by its probability.

    The higher ``smoothness`` (0 to 1), the likelier the best segmentation. Rows with the same
    key and text get the same pieces. A null or empty text has none. An input column called
    ``pieces`` is replaced.
    """
    model = read_model(model_path)
    passed = [field for field in docs.schema if field.name.lower() != "pieces"]
    names, seed = [field.name for field in passed], "_seed"
    while seed in names:
        seed += "_"

    def encode(batches):
        table = lattice(model, smoothness)
        for part in text_slices(batches, text, SLICE_BYTES):
            tokens, starts = pre_tokens(part[text].fill_null(""))
            coded = tokens.dictionary_encode()
            owners = np.repeat(np.arange(part.num_rows), np.diff(starts))
            seeds = part[seed].to_numpy(False).astype(np.int64).view(np.uint64)[owners]
            pieces, counts = sample_words(coded, seeds, np.arange(len(owners)) - starts[owners], table)
            pieces, owners = spell_unknown(pieces, np.repeat(owners, counts), table)
            bounds = np.searchsorted(owners, np.arange(part.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pieces, pa.int32()))
            yield pa.RecordBatch.from_arrays([part[name] for name in names] + [lists], names=[*names, "pieces"])

    seeded = docs.select(*names, F.xxhash64(key).alias(seed))
    return seeded.mapInArrow(encode, StructType([*passed, StructField("pieces", ArrayType(IntegerType()))]))


def decode_pieces(encoded: DataFrame, model_path: str, pieces: str = "pieces") -> DataFrame:
    """Add ``decoded``, the text that the pieces spell; a null list is null."""
    model = read_model(model_path)
    passed = [field for field in encoded.schema if field.name.lower() != "decoded"]
    names = [field.name for field in passed]

    def decode(batches):
        spelled = spellings(model)
        letters = np.frombuffer(b"".join(spelled), np.uint8)
        lengths = np.array([len(x) for x in spelled])
        begins = np.cumsum(lengths) - lengths
        for batch in (part for whole in batches for part in cut(whole, pc.list_value_length(whole[pieces]), SLICE_PIECES)):
            lists = batch[pieces]
            ids, sizes = lists.flatten().to_numpy(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(False)
            ends = np.concatenate([[0], np.cumsum(lengths[ids])])
            data = letters[np.repeat(begins[ids] - ends[:-1], lengths[ids]) + np.arange(ends[-1])]
            bounds = ends[np.concatenate([[0], np.cumsum(sizes)])]
            data = np.delete(data, bounds[:-1][sizes > 0])  # the space that encoding puts first
            bounds = (bounds - np.concatenate([[0], np.cumsum(sizes > 0)])).astype(np.int32)
            texts = pa.Array.from_buffers(pa.string(), len(lists), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
            texts = pc.if_else(lists.is_valid(), texts, None)
            yield pa.RecordBatch.from_arrays([batch[name] for name in names] + [texts], names=[*names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*passed, *StructType().add("decoded", "string").fields]))
