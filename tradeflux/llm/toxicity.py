"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are densities of lexicon words and stems, their closeness to words that
address the reader, and rates of capitals, exclamation, other punctuation and disguised
spellings. The lexicon is learned from the labels: words, and beginnings of words (for
languages that inflect), found in toxic documents much more often than in others.
The trees' output is calibrated by isotonic regression on labelled rows they have not
seen, so a score of 0.7 means about 70% toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tradeflux.llm.worker_state import keep_nothing
from tradeflux.session import checkpoint_root

# Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer "
    "tú ti tus usted ustedes vosotros".split()
)
NEAR = 5
STEM_LENGTHS = (4, 5, 6)
#: Usual stand-ins for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
_EDGES = ".,;:!?|\"'()[]{}*%&$#<>-_"
_DISGUISED = re.compile(r"[^\W\d_]+[\d@$!*.\-_]+[^\W\d_]+")
FEATURES = (
    "word_density", "stem_density", "word_hits", "stem_hits", "near_second_person", "disguised_hits",
    "capitals", "exclamation", "punctuation", "disguised",
)


def _keys(word: str) -> list[str]:
    """What the lexicon may hold of a word: itself, and its beginnings, marked by a final hyphen."""
    return [word, *(word[:n] + "-" for n in STEM_LENGTHS if len(word) > n)]


def _words(text: str) -> list[str]:
    return [w.strip(_EDGES) for w in text.lower().split()]


def features(text: str, lexicon: frozenset[str]) -> list[float]:
    """The values named in ``FEATURES``; zeros for a text without words."""
    raw = text.split()
    if not raw:
        return [0.0] * len(FEATURES)
    words, n = _words(text), len(raw)
    found = {w: (w in lexicon, any(k in lexicon for k in _keys(w)[1:])) for w in set(words)}
    hits = [i for i, w in enumerate(words) if found[w][0]]
    stems = [i for i, w in enumerate(words) if found[w][1]]
    you = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON])
    either = np.array(sorted({*hits, *stems}))
    near = 0
    if len(you) and len(either):
        after = np.searchsorted(you, either)
        gap = np.minimum(
            np.abs(you[np.minimum(after, len(you) - 1)] - either), np.abs(either - you[np.maximum(after - 1, 0)])
        )
        near = int((gap <= NEAR).sum())
    disguised = _DISGUISED.findall(text)
    plain = [re.sub(r"[.*\-_]", "", w.lower()).translate(DISGUISES) for w in disguised]
    letters = sum(map(str.isalpha, text)) if not text.isascii() else len(re.findall("[A-Za-z]", text))
    return [
        len(hits) / n,
        len(stems) / n,
        float(len(hits)),
        float(len(stems)),
        float(near),
        float(sum(w in lexicon for w in plain)),
        len(re.findall("[A-Z]", text)) / max(letters, 1),
        text.count("!") / n,
        len(re.findall(r"[^\w\s]", text)) / n,
        len(disguised) / n,
    ]


def _features(text: Column, lexicon: frozenset[str]) -> Column:
    @arrow_udf("array<double>")
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keep_nothing()
        for texts in batches:
            yield pa.array([features(t.as_py() or "", lexicon) for t in texts], pa.list_(pa.float64()))

    return array_to_vector(computed(text)).alias("_features")


def learn_lexicon(labelled: DataFrame, size: int = 2000, least_ratio: float = 8.0, least_documents: int = 5) -> frozenset[str]:
    """Words and stems whose share of toxic documents is ``least_ratio`` times their share of the others.

    ``labelled`` has ``text`` and ``toxic``. Each document counts once for a word. The
    ``size`` strongest entries are returned, by ratio and then by documents.
    """

    @arrow_udf("array<string>")
    def distinct_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([sorted({k for w in _words(t.as_py() or "") for k in _keys(w) if w}) for t in texts], pa.list_(pa.string()))

    n = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    ratio = ((F.col("t") + 0.5) / ((n["toxic"] or 0) + 1)) / ((F.col("c") + 0.5) / ((n["clean"] or 0) + 1))
    rows = (
        labelled.select("toxic", F.explode(distinct_keys("text")).alias("key"))
        .groupBy("key")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
        .where((F.col("t") >= least_documents) & (ratio >= least_ratio))
        .orderBy(ratio.desc(), F.desc("t"), "key")
        .limit(size)
        .select("key")
        .collect()
    )
    return frozenset(r["key"] for r in rows)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model; without ``trees`` every score is ``base_rate``."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float

    def score(self, docs: DataFrame, out: str = "score") -> DataFrame:
        """``docs`` with the probability, 0 to 1, that each text is toxic; null and empty texts get one too.

        A column of ``docs`` that is named like ``out`` is replaced.
        """
        if self.trees is None:
            return docs.withColumn(out, F.lit(self.base_rate))
        # The document's columns stay in a struct, clear of the names that the models add.
        rows = docs.select(F.struct("*").alias("_doc"), _features(F.col("text"), self.lexicon))
        rows = self.calibration.transform(_margin(self.trees, rows))
        score = F.least(F.greatest(F.col("_score"), F.lit(0.0)), F.lit(1.0))
        return rows.withColumn("_doc", F.col("_doc").withField(f"`{out}`", score)).select("_doc.*")


def _margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    kept = [c for c in rows.columns if c != "_features"]
    return trees.transform(rows).select(*kept, vector_to_array("probability")[1].alias("_margin"))


def fit_toxicity(labelled: DataFrame, sample_rows: int = 20_000, trees: int = 12, depth: int = 3, seed: int = 7) -> ToxicityModel:
    """Learn from ``labelled`` (``doc_id, text, toxic``), of which at most about ``sample_rows`` are used.

    Rows are chosen by a hash of their text, and by another hash a third of them goes to
    the calibration. Rows without a label are ignored. With one class only there are no
    trees, and all scores are that class's rate.
    """
    checkpoint_root(labelled.sparkSession)
    labelled = labelled.where("toxic is not null").select("text", F.col("toxic").cast("double").alias("toxic"))
    total = labelled.count()
    share = min(1.0, sample_rows / max(total, 1))
    chosen = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000)
    part = F.pmod(F.xxhash64("text", F.lit(seed + 1)), F.lit(3))
    rows = labelled.where(chosen).withColumn("_part", part).checkpoint(eager=True)
    fit = rows.where("_part > 0")
    rate = rows.agg(F.avg("toxic")).first()[0] or 0.0
    if fit.select("toxic").distinct().count() < 2 or rows.where("_part = 0").isEmpty():
        return ToxicityModel(frozenset(), None, None, float(rate))
    lexicon = learn_lexicon(fit)
    rows = rows.select("toxic", "_part", _features(F.col("text"), lexicon))
    # At most sample_rows rows of ten numbers each.
    rows = rows.coalesce(4).checkpoint(eager=True)
    classifier = GBTClassifier(
        featuresCol="_features", labelCol="toxic", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed
    )
    model = classifier.fit(rows.where("_part > 0"))
    isotonic = IsotonicRegression(featuresCol="_margin", labelCol="toxic", predictionCol="_score")
    return ToxicityModel(lexicon, model, isotonic.fit(_margin(model, rows.where("_part = 0"))), float(rate))
