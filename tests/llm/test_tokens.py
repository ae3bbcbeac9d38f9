"""Token counts, sampled pieces and token files against the tokenizer libraries."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bazaar.llm.segmentation import SampledPaths, decode_pieces, encode_sampled, lattice
from bazaar.llm.token_counts import count_tokens, processor, read_model
from bazaar.llm.token_store import TokenFile, pack, read_tokens, write_tokens
from bazaar.llm.word_encoder import WordEncoder

ODD_PARTS = [" ", "  ", "\n", "A", "the", "'s", "▁", "é", "é", "́", "<s>", "<|endoftext|>", "\x00", "1", "!", "=", "̸", "🙂", "ΑΣ", "İ", " ", "中"]


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(3)
    return ["".join(draw.choice(ODD_PARTS) for _ in range(draw.randint(0, 9))) for _ in range(3000)]


def test_counts_equal_the_library(spark, texts, odd_texts, piece_model):
    rows = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").unionByName(texts.select("doc_id", "text"))
    pieces = processor(read_model(piece_model))
    for row in count_tokens(rows, piece_model).collect():
        assert row.n_tokens == len(pieces.encode(row.text or "")), row.text
        assert row.n_bytes == len((row.text or "").encode())


def test_counts_replace_a_column_of_the_same_name(texts, piece_model):
    counted = count_tokens(texts, piece_model)
    assert sorted(counted.columns) == sorted(["doc_id", "text", "lang", "score", "n_bytes", "n_tokens"])
    assert counted.count() == texts.count()
    assert count_tokens(texts.where("false"), piece_model).count() == 0


def test_sampled_pieces_decode_to_the_text(spark, texts, odd_texts, documents, piece_model):
    rows = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    rows = rows.unionByName(texts.select("doc_id", "text")).unionByName(documents.select("doc_id", "text"))
    decoded = decode_pieces(encode_sampled(rows, piece_model), piece_model)
    assert decoded.where("decoded != coalesce(text, '')").count() == 0


def test_pieces_depend_on_key_and_text_only(documents, piece_model):
    once = {r.doc_id: r.pieces for r in encode_sampled(documents, piece_model).collect()}
    again = encode_sampled(documents.repartition(7, "source").select("text", "doc_id"), piece_model)
    assert {r.doc_id: r.pieces for r in again.collect()} == once
    other = encode_sampled(documents.withColumn("doc_id", F.col("doc_id") + 1_000_000), piece_model)
    assert {r.doc_id - 1_000_000: r.pieces for r in other.collect()} != once


def test_segmentations_are_drawn_by_their_weight(piece_model):
    table = lattice(read_model(piece_model), 0.5)
    vocabulary = {piece.decode(): at for at, piece in enumerate(table.spelled) if at > 258}

    def cuts(word):
        if not word:
            yield ()
        for end in range(1, len(word) + 1):
            if word[:end] in vocabulary:
                yield from ((vocabulary[word[:end]], *rest) for rest in cuts(word[end:]))

    weights = {cut: np.prod(table.weights[list(cut)]) for cut in cuts(" thing")}
    draws = 20_000
    pieces, counts = SampledPaths(pa.array(["thing"]), table).sample(np.zeros(draws, int), np.arange(draws, dtype=np.uint64), np.zeros(draws, int))
    found = Counter(tuple(x.tolist()) for x in np.split(pieces, np.cumsum(counts)[:-1]))
    for cut, weight in weights.items():
        assert found[cut] / draws == pytest.approx(weight / sum(weights.values()), abs=0.02)


def test_a_piece_can_stand_anywhere_in_a_long_word(piece_model):
    table = lattice(read_model(piece_model), 0.5)
    vocabulary = {piece.decode(): at for at, piece in enumerate(table.spelled) if at > 258}
    place, draws = 32, 4000

    def chance_of_crossing(word):
        edges = [(a, b, table.weights[vocabulary[word[a:b]]]) for b in range(1, len(word) + 1) for a in range(max(0, b - 20), b) if word[a:b] in vocabulary]
        ahead, behind = Counter({0: 1.0}), Counter({len(word): 1.0})
        for a, b, weight in edges:
            ahead[b] += ahead[a] * weight
        for a, b, weight in sorted(edges, reverse=True):
            behind[a] += behind[b] * weight
        return sum(ahead[a] * weight * behind[b] for a, b, weight in edges if a < place < b) / behind[0]

    wanted, word = max((chance_of_crossing(word), word) for word in (" " + ("understanding" * 6)[shift:] for shift in range(13)))
    pieces, counts = SampledPaths(pa.array([word[1:]]), table).sample(np.zeros(draws, int), np.arange(draws, dtype=np.uint64), np.zeros(draws, int))
    lengths = np.array([len(x.decode()) if at > 258 else 1 for at, x in enumerate(table.spelled)])
    crossing = sum(place not in np.cumsum(lengths[x]) for x in np.split(pieces, np.cumsum(counts)[:-1]))
    assert wanted > 0.3 and crossing / draws == pytest.approx(wanted, abs=0.03)


def test_word_encoder_equals_the_library(odd_texts, word_tokenizer):
    with open(word_tokenizer, encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), end_id=2, kept=50)
    for part in (odd_texts[:1500], odd_texts[1500:], []):
        ids, counts = encoder.encode(pa.array(part, pa.string()))
        wanted = [[*x.ids, 2] for x in encoder.tokenizer.encode_batch(part, add_special_tokens=False)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1]) if len(x)] == wanted


def test_any_token_is_read_without_the_others():
    ids = np.random.default_rng(0).choice([0, 1, 255, 256, 65_535, 65_536, 2**32 - 1], 3000).astype(np.uint32)
    file = TokenFile(pack(ids, np.array([5]), np.array([3000])))
    assert [file[at] for at in range(3000)] == ids.tolist() == file.all().tolist()
    with pytest.raises(IndexError):
        file[3000]


def test_files_hold_every_document_in_order(spark, texts, documents, word_tokenizer):
    from tokenizers import Tokenizer

    rows = texts.select("doc_id", "text").unionByName(documents.select((F.col("doc_id") + 100).alias("doc_id"), "text"))
    found = read_tokens(write_tokens(rows, word_tokenizer, 2)).withColumn("sum", F.crc32("ids")).drop("ids").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(word_tokenizer), 0
    wanted = sorted(rows.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    assert len(found) == len(wanted)
    for row, document in zip(found, wanted):
        ids = [*tokenizer.encode(document.text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.sum) == (document.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_tokens(write_tokens(rows.where("false"), word_tokenizer, 2)).count() == 0
