"""Toxicity as an ordinal severity, by cumulative-link regression.

Severity has ordered grades: 0 for clean texts, then the labelled toxic texts by how
many different toxic terms they hold. One set of term weights serves all thresholds:
P(grade > k) = sigmoid(weights . terms - threshold_k). Terms are lower-case words and
their beginnings, so inflected forms share a weight. A text's score is its expected
severity, the sum of those probabilities.

The model is fitted on a bounded sample of labelled texts; every text is scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormcell.llm.scratch import keep

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)
GRADES = 3
MOST_LABELLED = 8_000
#: Twice the log-likelihood gain that a term must bring over chance to be used. Low, so that
#: insults of a language with a handful of toxic texts count; the fit's penalty weighs them.
LEAST_GAIN = 10.0


def word_terms(word: str) -> tuple[str, ...]:
    """A word's terms: itself, and its beginnings marked by a hyphen."""
    return (word, *(word[:n] + "-" for n in PREFIXES if len(word) > n))


def text_terms(text: str) -> set[str]:
    return {t for w in set(WORD.findall(text.lower())) for t in word_terms(w)}


@dataclass
class SeverityModel:
    """Term weights shared by all grades, and one threshold below each grade but the first."""

    weights: dict[str, float]
    thresholds: list[float]

    def probabilities(self, total: float) -> np.ndarray:
        """P(grade > k) for each k, given a text's sum of term weights."""
        return 1 / (1 + np.exp(np.asarray(self.thresholds) - total))


def fit_cumulative_link(rows: list[list[int]], grades: np.ndarray, n_terms: int, n_grades: int,
                        penalty: float = 3e-4, steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the penalised likelihood, by Adam.

    ``rows`` hold the places of the terms that occur in each text. The gaps between
    thresholds are fitted as logarithms, which keeps them in order.
    """
    n = len(rows)
    text = np.repeat(np.arange(n), [len(r) for r in rows])
    term = np.array([t for r in rows for t in r], np.int64)
    params = np.zeros(n_terms + n_grades - 1)
    params[n_terms] = 1.0
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, free = params[:n_terms], params[n_terms:]
        gaps = np.exp(free[1:])
        thresholds = free[0] + np.concatenate([[0], np.cumsum(gaps)])
        total = np.bincount(text, weights[term], n)
        # P(grade = k) is the difference of neighbouring cumulative probabilities.
        over = np.hstack([np.ones((n, 1)), 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -40, 40))), np.zeros((n, 1))])
        slope = over * (1 - over)
        at = np.arange(n)
        chance = np.maximum(over[at, grades] - over[at, grades + 1], 1e-12)
        by_total = (slope[at, grades + 1] - slope[at, grades]) / chance
        by_threshold = np.zeros((n, n_grades + 1))
        by_threshold[at, grades] += slope[at, grades] / chance
        by_threshold[at, grades + 1] -= slope[at, grades + 1] / chance
        d = by_threshold[:, 1:-1].mean(0)
        gradient = np.concatenate([np.bincount(term, by_total[text], n_terms) / n + penalty * weights,
                                   [d.sum()], np.cumsum(d[::-1])[::-1][1:] * gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        params -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    free = params[n_terms:]
    return params[:n_terms], free[0] + np.concatenate([[0], np.cumsum(np.exp(free[1:]))])


def gain(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Signed log-likelihood ratio of a term's share in toxic texts against its share in clean ones."""
    def entropy(k, n):
        p = np.clip(k / max(n, 1), 1e-12, 1 - 1e-12)
        return k * np.log(p) + (n - k) * np.log(1 - p)

    both = 2 * (entropy(toxic, n_toxic) + entropy(clean, n_clean) - entropy(toxic + clean, n_toxic + n_clean))
    return both * np.sign(toxic * n_clean - clean * n_toxic)


def fit_severity(docs: DataFrame, labels: DataFrame, grades: int = GRADES, most_labelled: int = MOST_LABELLED,
                 least_gain: float = LEAST_GAIN) -> SeverityModel:
    """Fit the model on at most ``most_labelled`` labelled texts, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels are left out. Without
    texts of both kinds the model has no terms and finds nothing toxic.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_labelled)
    texts = keep(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
                 .select("toxic", "text").limit(most_labelled), "labelled")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return SeverityModel({}, [np.inf] * (grades - 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[toxic].update(text_terms(text.as_py()))
        for toxic, terms in enumerate(found):
            yield pa.RecordBatch.from_pydict({"toxic": pa.array([toxic] * len(terms), pa.int32()), "term": pa.array(terms.keys(), pa.string()),
                                              "n": pa.array(terms.values(), pa.int64())})

    @F.pandas_udf("double")
    def strength(toxic, clean):
        import pandas as pd

        return pd.Series(gain(toxic.to_numpy(float), clean.to_numpy(float), sizes[1], sizes[0]))

    terms = (texts.mapInArrow(count, "toxic int, term string, n long").groupBy("term")
             .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
                  F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean"))
             # Only terms of toxic texts mark severity.
             .where(F.col("toxic") * sizes[0] > F.col("clean") * sizes[1])
             .where(strength("toxic", "clean") >= least_gain).orderBy("term").collect())
    place = {r["term"]: i for i, r in enumerate(terms)}
    if not place:
        return SeverityModel({}, [np.inf] * (grades - 1))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sorted(place[t] for t in text_terms(text.as_py()) if t in place) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], names=["toxic", "terms"])

    sample = texts.mapInArrow(match, "toxic int, terms array<int>").collect()
    rows = [r["terms"] for r in sample]
    toxic, found = np.array([r["toxic"] for r in sample]), np.array([len(r) for r in rows])
    cuts = np.quantile(found[toxic == 1], np.arange(1, grades - 1) / (grades - 1))
    severity = np.where(toxic == 1, 1 + np.searchsorted(cuts, found, side="left"), 0)
    weights, thresholds = fit_cumulative_link(rows, severity, len(place), grades)
    return SeverityModel({t: float(weights[i]) for t, i in place.items()}, thresholds.tolist())


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity``, the expected grade, and ``toxic``, whether it is likelier above 0 than not.

    A null or empty text has no terms and gets the severity of a text without any.
    Columns of ``docs`` with these names are replaced.
    """
    @F.pandas_udf("severity double, toxic boolean")
    def score(texts):
        import pandas as pd

        known: dict[str, tuple[str, ...]] = {}
        totals = []
        for text in texts:
            found: set[str] = set()
            for word in set(WORD.findall(text.lower())):
                terms = known.get(word)
                if terms is None:
                    terms = known[word] = tuple(t for t in word_terms(word) if t in model.weights)
                found.update(terms)
            totals.append(sum(model.weights[t] for t in sorted(found)))
        over = model.probabilities(np.array(totals, float).reshape(-1, 1))
        return pd.DataFrame({"severity": over.sum(1), "toxic": over[:, 0] >= 0.5})

    scored = docs.withColumn("_score", score(F.coalesce("text", F.lit(""))))
    return scored.withColumns({"severity": F.col("_score.severity"), "toxic": F.col("_score.toxic")}).drop("_score")


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with their own columns only."""
    columns = [F.col(f"_row.`{c}`").alias(c) for c in docs.columns]
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), "text")
    return score_severity(packed, model).where("NOT toxic").select(*columns)
