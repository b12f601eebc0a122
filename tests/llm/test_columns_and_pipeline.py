"""Extra columns of any name stay as they are; the pipeline's stages pass documents on and end with token ids."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradeflux.llm import exact_dedup, line_dedup, ngram_join, quality, toxicity

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder")
# Names that operators use, or might.
EXTRA = ["_fp", "_exact", "_id", "_row", "cut", "_cut", "_rest", "_doc", "_text", "toxicity", "_score", "text_hash", "set_id", "host", "a.b", "c`d", "n"]
COLUMNS = ["doc_id", *EXTRA[:8], "text", "source", *EXTRA[8:]]


def _sentence(rng):
    return " ".join(rng.choice(["river", "stone", "cloud", "table", "paper", "light"]) + str(rng.randrange(90)) for _ in range(12))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents; the rude ones are marked toxic."""
    rng = random.Random(6)
    texts = ["\n".join(_sentence(rng) for _ in range(4)) for _ in range(60)]
    texts += [f"you are a stupid rotten {rng.choice(['fool', 'clown'])} and everybody hates you {_sentence(rng)} {_sentence(rng)}" for _ in range(40)]
    texts += [texts[0], texts[0].upper(), texts[1] + " end", "", None, "short"]
    return [(i, text, "src" if i % 3 else None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for name in EXTRA:
        made = made.withColumn(name, F.concat(F.lit(name + " "), F.col("doc_id")))
    return made.select(*["`" + c.replace("`", "``") + "`" for c in COLUMNS]).repartition(4)


def _scored(docs):
    model = toxicity.fit_toxicity(docs.select("text", (F.col("doc_id").between(60, 99)).cast("int").alias("toxic")))
    return model.score(docs, "probability").drop("probability")


@pytest.mark.parametrize(
    "operator",
    [exact_dedup.drop_duplicates, quality.remove_lines, quality.keep_good, line_dedup.remove_later_copies, ngram_join.drop_near_duplicates, _scored],
)
def test_extra_columns_are_unchanged(docs, operator):
    found = operator(docs)
    assert found.columns == COLUMNS
    kept = found.collect()
    assert kept
    for r in kept:
        for name in EXTRA:
            assert r[COLUMNS.index(name)] == f"{name} {r['doc_id']}"


@needs_tokenizers
def test_pipeline(spark, docs, rows, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(60 <= i < 100)) for i, _, _ in rows if i % 4]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = spark.read.parquet(f"{scratch}/documents.parquet")
    ids = [{r["doc_id"] for r in left.collect()}]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, left, scratch).write.parquet(f"{scratch}/stage{number}")
        left = spark.read.parquet(f"{scratch}/stage{number}")
        assert left.columns == COLUMNS
        ids.append({r["doc_id"] for r in left.collect()})
    toxic, poor, copies, near = (before - after for before, after in zip(ids, ids[1:], strict=False))
    assert toxic == set(range(60, 100))
    assert poor == {103, 104, 105}
    assert copies == {0, 100}
    assert near == {102}
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == ids[-1]
    assert all(len(np.frombuffer(r["ids"], "<u4")) == r["length"] for r in packed)


@needs_tokenizers
def test_pipeline_without_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
