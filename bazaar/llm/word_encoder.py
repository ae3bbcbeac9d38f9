"""Token ids of whole texts from a word-level BPE tokenizer, each distinct word encoded once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .batches import words_of

#: Common lower-case letters, then ASCII punctuation without the apostrophe of "it's".
#: The tokenizer always cuts such a word between the two.
LETTERS_THEN_MARKS = r"^(?P<letters>[a-zß-öø-ÿα-ωа-я]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"

#: The characters by which byte-level vocabularies spell bytes: printable ones stand for themselves, the others follow 255.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLING = {byte: 256 + at for at, byte in enumerate(sorted(set(range(256)) - PRINTABLE))}


class WordEncoder:
    """Encodes texts word by word through the tokenizers library and remembers up to ``kept`` words.

    Right for byte-level tokenizers that lower-case, drop white space and never join characters across it.
    """

    def __init__(self, tokenizer_json: str, end_id: int, kept: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id, self.kept = end_id, kept
        self.forget()

    def forget(self) -> None:
        """Start with two known entries: the empty part and the end of a text."""
        self.known = {"": 0}
        self.ids, self.lengths = [np.array([self.end_id], np.uint32)], [np.array([0, 1])]

    def entries(self, parts: list[str], letters: bool) -> np.ndarray:
        """Entry number of each part; parts not seen before go through the tokenizer.

        Parts of common lower-case letters need no normalising or splitting, and go straight to its model.
        """
        new = [x for x in parts if x not in self.known]
        if new:
            if letters:
                merge = self.tokenizer.model.tokenize
                found = [[y.id for y in merge(x.encode().decode("latin-1").translate(SPELLING))] for x in new]
            else:
                found = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            start = len(self.known) + 1
            self.known.update(zip(new, range(start, start + len(new))))
            self.lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            self.ids.append(np.fromiter((i for x in found for i in x), np.uint32))
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text's followed by the end id, and the number of ids per text."""
        if len(self.known) > self.kept:
            self.forget()
        codes, words, starts = words_of(texts)
        split = pc.extract_regex(pc.ascii_lower(words), LETTERS_THEN_MARKS)
        known = split.is_valid()
        parts = [pc.if_else(known, "", words), *(pc.fill_null(pc.struct_field(split, name), "") for name in ("letters", "marks"))]
        of_word = np.empty((len(words), 3), np.int64)
        for column, part in enumerate(parts):
            part = part.dictionary_encode()
            of_word[:, column] = self.entries(part.dictionary.to_pylist(), column == 1)[part.indices.to_numpy(False)]
        sequence = np.insert(of_word[codes].ravel(), 3 * starts[1:], 1)
        self.ids, self.lengths = [np.concatenate(self.ids)], [np.concatenate(self.lengths)]
        lengths = self.lengths[0][sequence]
        begins = (np.cumsum(self.lengths[0]) - self.lengths[0])[sequence]
        ends = np.cumsum(lengths)
        ids = self.ids[0][np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        upto = np.concatenate([[0], ends])[3 * starts + np.arange(len(starts))]
        return ids, np.diff(upto)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    """One encoder per Python worker, so its words serve all the worker's tasks."""
    return WordEncoder(tokenizer_json, end_id)
