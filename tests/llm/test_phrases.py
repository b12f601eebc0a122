"""Collocations against a plain count of all phrases. Texts are made up from a few words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tradeflux.llm import phrases, queries

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def _rows():
    rng = random.Random(3)
    words = ["new", "york", "city", "The", "the", "of", "État", "a\x00b", "x\x1cy", "\xa0", "東京"]

    def prose(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", " New York City "]) for _ in range(n))

    rows = [(i, prose(rng.randint(1, 60)), rng.choice(["en", "fr", "", None]), "x") for i in range(150)]
    return [*rows, rows[0], (None, None, "en", None), (7, "", "de", None), (8, "same words here " * 300, "en", "x")]


def _plain(rows, min_count=10, longest=3, inside=50, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= min_count}
        around = Counter()
        for p, n in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i : i + size]] = max(around[p[i : i + size]], n)
        kept = []
        for p, a in frequent.items():
            if 100 * around[p] >= inside * a:
                continue
            score, _, left, right = min(
                (1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))
            )
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), "doc_id long, text string, lang string, n string").repartition(7)


@pytest.mark.parametrize(
    "options", [{}, {"min_count": 3, "longest": 4, "shards": 1}, {"min_count": 2, "shards": 5, "inside_percent": 90}, {"top": 5}]
)
def test_collocations_match_a_plain_count(docs, options):
    found = phrases.collocations(docs, **options)
    assert found.columns == COLUMNS
    names = {"min_count": "min_count", "longest": "longest", "inside_percent": "inside", "top": "top"}
    expected = _plain(_rows(), **{names[k]: v for k, v in options.items() if k in names})
    assert len(expected) > 5
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_a_full_map_of_candidates_loses_nothing(docs, monkeypatch):
    monkeypatch.setattr(phrases, "MAX_MAP_BITS", 7)
    assert sorted(tuple(r) for r in phrases.collocations(docs).collect()) == _plain(_rows())


def test_score_beyond_64_bits(spark):
    """Counts whose products pass 64 bits are divided exactly."""
    a, left, right = 3_000_000_007, 4_000_000_009, 5_000_000_021
    counts = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert counts.select(phrases.score()).first()[0] == 1_000_000 * a * a // (left * right)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_query(spark, scratch):
    rows = [(i, f"big apple number {i}", "en") for i in range(12)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.frequent_phrases(spark, scratch)
    assert [tuple(r) for r in found.collect()] == [("en", 1, "big apple number", 12, 12, 12, 48, 1_000_000)]
