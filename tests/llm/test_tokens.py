"""Token ids, their files and packing, against the library itself and brute force."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulwise.llm import packing, token_files
from haulwise.llm.tokens import Encoder, tokenizer_path, with_ids

# Made up for the test: odd white space, marks, scripts and special-token text.
ODD = ["", None, " ", "\n", "It's a  test.\n\nNew line", "tab\tand\r\nreturn ", "\x85nel\xa0hard", "end \n start",
       "<|endoftext|> as text", "日本語 テキスト", "é é ΣΑΣ", "A" * 9000, "a b " * 6000, "x\x00y z"]
SCHEMA = "doc_id long, text string, length string, part string, ids string"


def docs(spark, texts):
    return spark.createDataFrame([(i * 7, t, "clash", "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    encoder, rng = Encoder(tokenizer_path(name)), random.Random(5)
    parts = ["a", "b", "'s", "'", "T", "1", "!", ".", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "́", "世", "🙂", "\x00"]
    texts = [t or "" for t in ODD] + ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids == np.array(encoder.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(30)] + [0, 5])
    lengths = token_files.code_lengths(counts, 10)
    assert lengths.max() <= 10 and lengths[30] == 0
    assert sum(2.0**-b for b in lengths if b) == 1
    assert list(token_files.code_lengths(np.array([5, 9, 12, 13, 16, 45]))) == [4, 4, 3, 3, 3, 1]
    assert list(token_files.code_lengths(np.array([0, 4]))) == [0, 1]


def test_token_files_round_trip(spark, tmp_path):
    frame = docs(spark, ODD)
    tokens = with_ids(frame, tokenizer_path("byte_bpe_50k.json"), 0)
    token_files.write_ids(tokens, str(tmp_path / "ids"))
    read = {r["doc_id"]: r for r in token_files.with_starts(token_files.read_ids(spark, str(tmp_path / "ids"))).collect()}
    encoder, start = Encoder(tokenizer_path("byte_bpe_50k.json")), 0
    for i, text in enumerate(ODD):
        ids = [*encoder.library.encode(text or "", add_special_tokens=False).ids, 0]
        assert bytes(read[i * 7]["ids"]) == np.array(ids, "<u4").tobytes()
        assert read[i * 7]["start"] == start
        start += len(ids)


def test_documents_are_encoded_once_into_ordered_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "PART_IDS", 50)
    made = spark.sparkContext.accumulator(0)
    encode = token_files.Code.encode

    class Counting(token_files.Code):
        def encode(self, blocks):
            made.add(len(blocks) if isinstance(blocks, list) else 1)
            return encode(self, blocks)

    monkeypatch.setattr(token_files, "Code", Counting)
    ids = {i: np.arange(i % 40, dtype="<u4") for i in range(300)}
    rows = [(i * 7 % 300, ids[i * 7 % 300].tobytes()) for i in range(300)]
    token_files.write_ids(spark.createDataFrame([*rows, (None, b"\x05\0\0\0")], "doc_id long, ids binary"), str(tmp_path / "ids"))
    assert made.value == 301
    read = token_files.with_starts(token_files.read_ids(spark, str(tmp_path / "ids"))).orderBy(F.asc_nulls_first("doc_id")).collect()
    assert [bytes(r.ids) for r in read[1:]] == [ids[i].tobytes() for i in range(300)]
    assert [r.start for r in read] == [0, *(1 + sum(j % 40 for j in range(i)) for i in range(300))]


def test_words_are_merged_once_whatever_marks_follow():
    encoder = Encoder(tokenizer_path("byte_bpe_50k.json"))
    merged, merge = [], encoder.merge
    encoder.merge = lambda word: merged.append(word) or merge(word)
    text = "one word, two word. three word! word?! word"
    ids, = encoder.encode([text])
    assert ids == np.array(encoder.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert sum("word" in x for x in merged) == 1


def test_token_files_of_no_documents(spark, tmp_path):
    token_files.write_ids(with_ids(docs(spark, ODD).limit(0), tokenizer_path("byte_bpe_50k.json"), 0), str(tmp_path / "ids"))
    assert token_files.read_ids(spark, str(tmp_path / "ids")).count() == 0


def check_places(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_packing_is_gapless_and_whole(spark):
    rows = packing.packed_sequences(docs(spark, ODD)).collect()
    check_places(rows, 4096)
    encoder = Encoder(tokenizer_path("word_bpe_49k.json"))
    for i, text in enumerate(ODD):
        ids = np.array([*encoder.library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i * 7), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 4096))
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[k:k + 4096].tobytes()) for k in range(0, len(ids), 4096)]
    assert packing.packed_sequences(docs(spark, ODD).limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_packing_plan_is_close_to_the_lower_bound(spark, seed):
    rng = random.Random(seed)
    sizes = [min(100, max(1, int(rng.lognormvariate(3, 1)))) for _ in range(3000)] + [40] * 500
    frame = spark.createDataFrame([(i, 0, n) for i, n in enumerate(sizes)], "doc_id long, piece int, length long")
    rows = packing.pack(frame, 100).collect()
    assert len(rows) == len(sizes)
    assert check_places(rows, 100) <= 1.02 * max(sum(sizes) / 100, sum(n > 50 for n in sizes)) + 1
