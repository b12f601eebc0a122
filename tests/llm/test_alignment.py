"""Aligned tokens of two tokenizers against a plain reading that compares all byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tradeflux.llm import alignment, queries

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
FILES = (f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model")
# Made-up texts; the odd ones hold special tokens, white space of many kinds and characters that a tokenizer changes.
TEXTS = [
    None, "", " ", "word", "Some words, some more words.", "Some words, some more words.", "unbelievable antidisestablishment",
    "a  b   c \n d\n\n e\t", "<|endoftext|> <s> </s> <0x41>", "東京 😀 naïve cafés ß ﬁ", "▁ changed", "x" * 300, "no break \x85 \x1c",
    " leading and trailing ", "the cat sat on the mat " * 400,
]
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _plain(texts):
    """The same columns, from whole texts and by comparing every token with every other one."""
    a_library, b_library = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_library.encode_special_tokens = True
    known = {c: b for b, c in alignment.byte_letters().items()}

    def spans(parts):
        ends = [0]
        for p in parts:
            ends.append(ends[-1] + len(p))
        return list(zip(ends, ends[1:], strict=False))

    described = []
    for text in texts:
        a = a_library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_library.encode(text) if text else []
        a_parts = [bytes(known[c] for c in a_library.id_to_token(i)) for i in a]
        b_parts = [
            bytes([int(p[3:5], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(b, map(b_library.id_to_piece, b), strict=True)
        ]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            described.append(([], [], [], ""))
            continue
        a_spans, b_spans = spans(a_parts), spans(b_parts)
        links = [(i, j) for i, (s, e) in zip(a, a_spans, strict=True) for j, (t, f) in zip(b, b_spans, strict=True) if s < f and t < e]
        groups, start = [], 0
        for cut in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            inside = [[str(i) for i, (s, e) in zip(ids, places, strict=True) if start <= s and e <= cut] for ids, places in ((a, a_spans), (b, b_spans))]
            groups.append("|".join(",".join(x) for x in inside))
            start = cut
        described.append((a, b, links, ";".join(groups)))
    counts = Counter(link for _, _, links, _ in described for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (
            len(a), len(b), shown.count(";") + 1 if shown else 0, len(links), sum(counts[x] == best[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(shown.encode()).hexdigest() if shown else "",
        )
        for a, b, links, shown in described
    ]


@pytest.fixture(scope="module")
def expected():
    return sorted((i, *row) for i, row in enumerate(_plain(TEXTS)))


@pytest.mark.parametrize("max_sent_pairs", [1_000_000, 20, 0])
def test_alignment_matches_a_plain_reading(spark, expected, max_sent_pairs):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pair int, row string")
    found = alignment.align_documents(docs.repartition(3), *FILES, max_sent_pairs=max_sent_pairs)
    assert found.columns == COLUMNS
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_words_are_aligned_as_whole_texts_are():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    assert aligner.by_word
    words = aligner.describe(TEXTS[3:])
    aligner.by_word, aligner.known = False, {}
    assert aligner.describe(TEXTS[3:]) == words


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, *FILES).collect() == []


def test_query_returns_a_row_for_every_document(spark, scratch):
    spark.createDataFrame([(3, "one text"), (None, "no id"), (4, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.aligned_tokens(spark, scratch)
    assert found.columns[: len(COLUMNS)] == COLUMNS
    assert {r["doc_id"]: r["n_links"] > 0 for r in found.collect()} == {3: True, None: True, 4: False}
