"""Token ids found word by word against those the library gives for whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradeflux.llm import packing
from tradeflux.llm.word_bpe import ID_TYPE, WordEncoder, encoder, slices

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
# Made-up parts of texts: special tokens in several spellings, letters that change with case, white space of many kinds.
PARTS = [
    "<|EndOfText|>", "<|endoftext|>", "<|startOFtext|>", "a", "B", "é", "É", "é", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "½", "²", "ª",
    "'s", "'S", "'ll", "'", ",", ".", "_", "-", "12", "%%%", "…", "—", "東", "ß", "İ", "ſ", "word", "THE", "\x00", "<", "|>", "µ", "Ω",
]


@pytest.mark.parametrize("max_words", [150_000, 10])
def test_ids_are_those_of_the_library(max_words):
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as file:
        text = file.read()
    rng = random.Random(2)
    texts = ["", "a <|EndOfText|> b", *("".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(5000))]
    expected = [
        np.array(e.ids, dtype=ID_TYPE).tobytes() for e in Tokenizer.from_str(text).encode_batch_fast(texts, add_special_tokens=False)
    ]
    encoder = WordEncoder(text, max_words)
    assert encoder.by_word
    assert [ids for i in range(0, len(texts), 500) for ids in encoder.encode(texts[i : i + 500])] == expected


def test_sequences_of_one_length_share_a_folder(spark, scratch):
    docs = spark.createDataFrame([(i, "word " * i) for i in range(1, 40)], "doc_id long, text string")
    sequences = packing.pack(docs, f"{TOKENIZERS}/word_bpe_49k.json", longest=16)
    packing.write_buckets(sequences, f"{scratch}/out")
    written = spark.read.parquet(f"{scratch}/out").collect()
    assert len(written) == sequences.count()
    assert {r["bucket"] for r in written} == {0, 1, 2, 3, 4}
    assert all(r["length"] == 2 ** r["bucket"] == len(r["ids"]) // 4 for r in written)


def test_texts_are_taken_a_slice_at_a_time():
    taken = []
    texts = (taken.append(i) or "word" for i in range(100))
    assert next(slices(texts, 40)) == (0, ["word"] * 10)
    assert len(taken) == 11


def test_tasks_encode_without_threads_of_their_own(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "")
    monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as file:
        words = encoder(file.read())
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
    for word in ["end.", "what?!", "it's", "it's,", "'s", "a_b_", "_", "|", "x1.", "été***", "dogs'", "a-b."]:
        assert words._parts(word) == words.part.findall(word)
