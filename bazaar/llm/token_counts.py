"""Token counts without token ids.

A SentencePiece BPE model that was trained on text split at white space has no
piece that crosses from a word into the following space. A text's pieces are
therefore those of its pre-tokens, each a run of spaces with the word after it.
Every distinct pre-token of a slice of texts is counted once, the counts are
joined to the texts' pre-tokens through the dictionary's codes, and summed.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from .batches import add_columns, sums_between

SPACE = "▁"
#: Empty, or with a space that doesn't stand alone between two words.
UNEVEN = "^$|^ |  | $"


@lru_cache(maxsize=2)
def processor(model: bytes):
    """The SentencePiece processor of a serialised model, loaded once per Python worker."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    """Read a SentencePiece model file and check that its pieces never cross into a following space."""
    with open(path, "rb") as file:
        model = file.read()
    pieces = processor(model)
    if any(SPACE in pieces.id_to_piece(i).lstrip(SPACE) for i in range(pieces.get_piece_size())):
        raise ValueError(f"{path} has pieces that hold a word and the space after it")
    return model


def pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokens of texts in a row, each without its first space, and where each text's start; an empty text has none."""
    uneven = np.flatnonzero(pc.match_substring_regex(texts, UNEVEN).to_numpy(False))
    lists = pc.split_pattern(texts, " ")
    parts, lengths, last = [], pc.list_value_length(lists).to_numpy(False).astype(np.int64), 0
    for at in uneven:
        text = texts[at].as_py()
        found = [x[1:] for x in re.findall(" +[^ ]*", f" {text}")] if text else []
        parts += [lists.slice(last, at - last).flatten(), pa.array(found, pa.string())]
        lengths[at], last = len(found), at + 1
    parts.append(lists.slice(last).flatten())
    return pa.concat_arrays(parts), np.concatenate([[0], np.cumsum(lengths)])


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` (pieces of the whole text, no begin or end tokens).

    A null text counts as empty and has 0 of both. Rows stay as they are, repeated
    ones included; input columns named like the two results are replaced. The model
    file is read here and sent along, so executors need no copy of it.
    """
    model = read_model(model_path)

    def counted(texts: pa.Array) -> list[pa.Array]:
        tokens, starts = pre_tokens(pc.replace_substring(texts, SPACE, " "))
        coded = tokens.dictionary_encode()
        pieces = processor(model).encode(coded.dictionary.to_pylist(), num_threads=1)
        lengths = np.fromiter((len(x) or 1 for x in pieces), np.int64, len(pieces))  # a lone last space is one piece
        counts = sums_between(lengths[coded.indices.to_numpy(False)], starts)
        return [pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())]

    return add_columns(
        docs, text, StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]), counted
    )
