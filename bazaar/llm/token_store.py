"""Token ids on disk in directly addressable codes.

An id is cut into bytes, the lowest first. Level 0 holds the lowest byte of every
token, level 1 the next byte of those tokens that need one, and so on. A bitmap
beside each level marks the tokens that go on to the next level, and a directory
of running counts turns a bit's position into a position on that level. So any
token is read with one step per byte, and no block has to be decoded.

File layout, all numbers little-endian: ``DAC1``, the number of documents, tokens
and levels, then the documents' keys and ends, then for each level its length, its
bytes, its bitmap and the directory (ones before each block of 512 bits). Sections
start at multiples of 8 bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import cut_lineage, fresh_dir
from .batches import text_slices
from .word_encoder import word_encoder

MAGIC = b"DAC1\0\0\0\0"
BLOCK_BYTES = 64
#: A file is closed at the end of the document that takes it past this number of tokens.
FILE_TOKENS = 1 << 22
SLICE_BYTES = 8 << 20
#: Stands for a missing document key in the files.
NO_KEY = np.iinfo(np.int64).min


def pack(ids: np.ndarray, keys: np.ndarray, ends: np.ndarray) -> bytes:
    """The file for tokens ``ids`` of documents ``keys``, each ending before its entry in ``ends``."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % BLOCK_BYTES))
        ones = np.bitwise_count(bits).reshape(-1, BLOCK_BYTES).sum(1, dtype=np.int64)
        levels.append((rest.astype(np.uint8), bits, np.cumsum(ones) - ones))
        rest = rest[more] >> 8
    parts = [MAGIC, np.array([len(keys), len(ids), len(levels)], "<i8").tobytes(), keys.astype("<i8").tobytes(), ends.astype("<i8").tobytes()]
    for low, bits, directory in levels:
        parts += [np.array([len(low)], "<i8").tobytes(), low.tobytes() + bytes(-len(low) % 8), bits.tobytes(), directory.astype("<i8").tobytes()]
    return b"".join(parts)


class TokenFile:
    """Reads a file made by ``pack``; ``file[i]`` is token i."""

    def __init__(self, data: bytes | pa.Buffer):
        self.data, self.at = np.frombuffer(data, np.uint8), len(MAGIC)
        if self.data[: self.at].tobytes() != MAGIC:
            raise ValueError("not a token file")
        docs, self.tokens, levels = self.take(3, "<i8").tolist()
        self.keys, self.ends, self.levels = self.take(docs, "<i8"), self.take(docs, "<i8"), []
        for _ in range(levels):
            length = int(self.take(1, "<i8")[0])
            blocks = -(-length // (8 * BLOCK_BYTES))
            self.levels.append((self.take(length, np.uint8), self.take(blocks * BLOCK_BYTES, np.uint8), self.take(blocks, "<i8")))

    def take(self, count: int, kind: str | type) -> np.ndarray:
        size = count * np.dtype(kind).itemsize
        part = self.data[self.at : self.at + size].view(kind)
        self.at += size + -size % 8
        return part

    def __len__(self) -> int:
        return self.tokens

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.tokens:
            raise IndexError(at)
        token = 0
        for level, (low, bits, directory) in enumerate(self.levels):
            token |= int(low[at]) << 8 * level
            byte, bit = divmod(at, 8)
            if not bits[byte] >> bit & 1:
                break
            block = byte // BLOCK_BYTES
            before = np.bitwise_count(bits[block * BLOCK_BYTES : byte]).sum(dtype=np.int64)
            at = int(directory[block] + before) + int(bits[byte] & (1 << bit) - 1).bit_count()
        return token

    def all(self) -> np.ndarray:
        """Every token in order."""
        tokens = np.zeros(0, np.uint32)
        for low, bits, _ in reversed(self.levels):
            higher, tokens = tokens, low.astype(np.uint32)
            if len(higher):
                tokens[np.unpackbits(bits, count=len(low), bitorder="little").view(bool)] |= higher << 8
        return tokens


def file_system(path: str) -> tuple[FileSystem, str]:
    """The Arrow file system of a folder or file named as Spark names it, and its path there."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path)


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts and write their ids in ascending order of the integer ``key``.

    Each document's ids end with ``end_id``, so a null or empty text has that one id.
    Rows that share a key keep one entry each, and a null key comes first. Returns one
    row per file: ``path``, ``first_token`` (number of tokens in all files before it),
    ``docs`` and ``tokens``. A task that is repeated writes files under new names;
    only those of the finished one are listed.
    """
    folder = fresh_dir(docs.sparkSession, "tokens")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, place = file_system(folder)
        files.create_dir(place, recursive=True)
        encoder = word_encoder(tokenizer.value, end_id)
        ids, counts, keys = [], [], []

        def close() -> pa.RecordBatch:
            all_ids, all_keys, ends = np.concatenate(ids), np.concatenate(keys), np.cumsum(np.concatenate(counts))
            name = f"{uuid.uuid4().hex}.dac"
            with files.open_output_stream(f"{place}/{name}") as out:
                out.write(pack(all_ids, all_keys, ends))
            for part in (ids, counts, keys):
                part.clear()
            row = {"first_key": all_keys[0], "last_key": all_keys[-1], "part": order, "path": f"{folder}/{name}", "docs": len(all_keys), "tokens": len(all_ids)}
            return pa.RecordBatch.from_pylist([row])

        order = 0
        for batch in text_slices(batches, text, SLICE_BYTES):
            found, lengths = encoder.encode(batch[text].fill_null(""))
            ids.append(found)
            counts.append(lengths)
            keys.append(batch[key].cast(pa.int64()).fill_null(NO_KEY).to_numpy(False))
            if sum(map(len, ids)) >= FILE_TOKENS:
                yield close()
                order += 1
        if ids:
            yield close()

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    schema = "first_key long, last_key long, part long, path string, docs long, tokens long"
    written = cut_lineage(ordered.mapInArrow(write, schema), "token-files")
    before = Window.orderBy("first_key", "last_key", "part").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token"), "docs", "tokens")


def read_tokens(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Read files listed by ``write_tokens``: ``key``, ``start``, ``n_tokens`` and ``ids`` of each document.

    ``start`` counts the tokens of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in batches:
            for row in listed.to_pylist():
                system, place = file_system(row["path"])
                with system.open_input_file(place) as source:
                    file = TokenFile(source.read_buffer())
                starts = np.concatenate([[0], file.ends[:-1]])
                bounds = pa.py_buffer((4 * np.concatenate([starts, file.ends[-1:]])).astype(np.int32))
                ids = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds, pa.py_buffer(file.all().astype("<u4"))])
                keys = pa.array(file.keys, mask=file.keys == NO_KEY)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(starts + row["first_token"]), pa.array(file.ends - starts), ids], names=[key, "start", "n_tokens", "ids"]
                )

    # A stated number keeps the small list of files from being read by one task.
    tasks = max(1, min(files.count(), 4 * files.sparkSession.sparkContext.defaultParallelism))
    return files.repartition(tasks, "path").mapInArrow(read, f"`{key}` long, start long, n_tokens long, ids binary")
