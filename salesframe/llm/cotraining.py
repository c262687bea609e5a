"""Quality scores by co-training on two views of a document.

One classifier sees the text, the other what is known about the page: its source
and language, its length and layout. Both start from a sample of labelled documents.
In every round both score all unlabelled documents, and each learns from some that
the other one is sure about. Their calibrated scores are then combined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm import word_codes as wc
from salesframe.llm.linear import Features, calibrated, fit_logistic, sigmoid
from salesframe.llm.samples import sample_ids, with_rows

DIMS = 1 << 16
#: Documents per label (good, bad) to learn from, and rounds of exchange.
TRAINING_TEXTS = 2500
ROUNDS = 3
#: Different texts that each view labels for the other one per round, drawn from all
#: unlabelled documents whose log-odds in its eyes are at least ``SURE`` from even.
EXCHANGED = 500
SURE = 2.0
#: Documents count as good from this combined score on.
GOOD = 0.5


class View(NamedTuple):
    """A linear classifier and the calibration of its raw scores."""

    weights: np.ndarray
    intercept: float
    slope: float
    shift: float


class Model(NamedTuple):
    """Both views, and the log-odds of a good document before anything is known about it."""

    text: View
    page: View
    prior: float


def _hashed(numbers: np.ndarray, kind: int) -> np.ndarray:
    return (wc.mixed(numbers.astype(np.uint64) + np.uint64(kind << 56)) % np.uint64(DIMS)).astype(np.int64)


def _graded(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """A step for each share ``part / whole``: 0 for none, up to 12 for all, two steps per factor of three."""
    share = part / np.maximum(whole, 1)
    return np.where(share > 0, (12 + 1.3 * np.log2(np.maximum(share, 1e-9))).clip(1, 12).astype(int), 0)


def views(texts: list[str], sources: list, languages: list) -> tuple[Features, Features]:
    """The text view and the page view of each document, as sets of hashed features.

    Text: distinct words and symbol runs, the share of symbols, and of words that
    repeat the one before. Page: source, language, length, and the layout, which is
    lines, word lengths, capitals, and the number of distinct words for the length.
    """
    codes, bounds = wc.code_points(texts)
    capital = (codes >= 65) & (codes <= 90)
    words = wc.find_words(codes + np.uint32(32) * capital, bounds, wc.letter_number_symbol())
    n, size, rows = len(texts), np.diff(bounds), np.arange(len(texts))

    def within(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(mask))[bounds])

    count = np.bincount(words.owner, minlength=n)
    again = (words.hashes[1:] == words.hashes[:-1]) & (words.owner[1:] == words.owner[:-1])
    repeated = np.bincount(words.owner[1:][again], minlength=n)
    symbols = within((codes > 32) & (codes < 127)) - within(wc.letters_and_digits()[codes] & (codes < 127))
    vocabulary = Features(_hashed(words.hashes, 1), words.owner, n, DIMS)
    varied = np.bincount(vocabulary.owner, minlength=n) / np.maximum(count, 1)
    length = np.log2(np.maximum(count, 1)).astype(int)

    def steps(first: int, *columns: np.ndarray) -> np.ndarray:
        return np.concatenate([_hashed(c, first + k) for k, c in enumerate(columns)])

    text = vocabulary.with_more(steps(2, _graded(repeated, count), _graded(symbols, size)), np.tile(rows, 2))
    named = [wc.hash_words([str(x) for x in column]) >> np.uint64(8) for column in (sources, languages)]
    layout = [
        np.log2(np.maximum(size, 1)).astype(int),
        _graded(within(codes == 10), size),
        (2 * size / np.maximum(count, 1)).clip(0, 40).astype(int),
        _graded(within(capital), size),
        length * 64 + (-3 * np.log2(np.maximum(varied, 1e-6))).clip(0, 63).astype(int),
    ]
    return text, Features(steps(10, *layout, *named), np.tile(rows, len(layout) + 2), n, DIMS)


class Lessons(NamedTuple):
    """Documents as both views see them, and what each view is told about them (nan for nothing)."""

    features: tuple[Features, Features]
    told: tuple[np.ndarray, np.ndarray]


def lessons(texts: list[str], sources: list, languages: list, *told: np.ndarray) -> Lessons:
    seen = [views(texts[p], sources[p], languages[p]) for p in [*wc.chunks([len(t) for t in texts])] or [slice(0, 0)]]
    return Lessons(tuple(Features.joined(parts) for parts in zip(*seen)), told)


def fit(labelled: Lessons, exchanged: list[Lessons]) -> Model:
    """Both views, trained on labelled documents (1 good, 0 bad) and on what they told each other.

    A quarter of the labelled documents is kept for calibration.
    """
    labels = labelled.told[0]
    test = np.arange(len(labels)) % 4 == 0
    good = float(np.clip(labels.mean(), 0.02, 0.98)) if len(labels) else 0.5
    fitted = []
    for k, features in enumerate(labelled.features):
        whole = Features.joined([features, *(x.features[k] for x in exchanged)])
        wanted = np.concatenate([np.where(test, np.nan, labels), *(x.told[k] for x in exchanged)])
        used = wanted == wanted
        weights, intercept = fit_logistic(whole, np.where(used, wanted, 0), used.astype(float), penalty=3e-5, rounds=100)
        raw = features.dot(weights) + intercept
        fitted.append(View(weights, intercept, *(calibrated(raw[test], labels[test]) if test.any() else (1.0, 0.0))))
    return Model(*fitted, prior=float(np.log(good / (1 - good))))


def log_odds(model: Model, texts: list[str], sources: list, languages: list) -> list[np.ndarray]:
    """Calibrated log-odds that each document is good, by its text and by its page."""
    return [
        view.slope * (features.dot(view.weights) + view.intercept) + view.shift
        for view, features in zip(model, views(texts, sources, languages))
    ]


def scores(model: Model, texts: list[str], sources: list, languages: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Combined, text and page probability that each document is good.

    The views' log-odds are added up, so the surer view decides; what both of them
    know without looking counts once.
    """
    text, page = log_odds(model, texts, sources, languages)
    return sigmoid(text + page - model.prior), sigmoid(text), sigmoid(page)


def sure_documents(docs: DataFrame, marked: DataFrame, model: Model, size: int) -> DataFrame:
    """Documents without a label that one view is sure about: doc_id and ``kind``, up to ``size`` texts per kind.

    A kind names the view that learns and what it is told: ``text 1``, ``text 0``,
    ``page 1`` or ``page 0``. Every unlabelled document is scored; of equal texts one is taken.
    """
    scored = score_quality(docs.select("doc_id", "text", "source", "lang"), model)
    odds = lambda name: F.ln(F.col(name) / (1 - F.col(name)))
    kinds = [
        F.when(sign * odds(teacher) >= SURE, F.lit(f"{learner} {told}"))
        for learner, teacher in (("text", "page_score"), ("page", "text_score")) for told, sign in ((1, 1), (0, -1))
    ]
    found = scored.select("doc_id", F.xxhash64("text").alias("content"), F.explode(F.array_compact(F.array(*kinds))).alias("kind"))
    apart = found.join(marked.select("doc_id"), "doc_id", "left_anti").groupBy("kind", "content").agg(F.min("doc_id").alias("doc_id"))
    return sample_ids(apart, "kind", size)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on up to ``TRAINING_TEXTS`` documents per value of ``labels`` (doc_id, quality), and on all without one.

    Rows without doc_id are not learned from. Without labels both views know nothing.
    """
    docs = docs.select("doc_id", "text", "source", "lang")
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    rows = with_rows(docs, sample_ids(docs.select("doc_id").join(marked, "doc_id"), "quality", TRAINING_TEXTS)).collect()
    rows.sort(key=lambda r: r.doc_id * 0x9E3779B97F4A7C15 % (1 << 64))
    columns = lambda rows: ([r.text or "" for r in rows], [r.source for r in rows], [r.lang for r in rows])
    y = np.array([r.quality for r in rows], float)
    labelled, exchanged = lessons(*columns(rows), y, y), []
    model = fit(labelled, exchanged)
    for _ in range(ROUNDS if len(rows) else 0):
        chosen = sure_documents(docs, marked, model, EXCHANGED).groupBy("doc_id").agg(F.collect_list("kind").alias("kinds"))
        found = sorted(with_rows(docs, chosen).collect(), key=lambda r: r.doc_id)
        told = [np.array([1.0 if f"{v} 1" in r.kinds else 0.0 if f"{v} 0" in r.kinds else np.nan for r in found]) for v in ("text", "page")]
        exchanged.append(lessons(*columns(found), *told))
        model = fit(labelled, exchanged)
    return model


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (text, source, lang and more) with quality_score, text_score and page_score, each 0 to 1.

    A null text is scored as an empty one, a null source or language as a name of its own.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("quality_score double, text_score double, page_score double")
    def quality(texts: pd.Series, sources: pd.Series, languages: pd.Series) -> pd.DataFrame:
        texts, sources, languages = texts.fillna("").tolist(), sources.tolist(), languages.tolist()
        parts = [np.zeros((3, 0))]
        for p in wc.chunks([len(t) for t in texts]):
            parts.append(np.stack(scores(held.value, texts[p], sources[p], languages[p])))
        return pd.DataFrame(np.concatenate(parts, axis=1).T, columns=["quality_score", "text_score", "page_score"])

    names = ["quality_score", "text_score", "page_score"]
    docs = docs.drop(*names).withColumn("_quality", quality("text", "source", "lang"))
    return docs.withColumns({n: F.col(f"_quality.{n}") for n in names}).drop("_quality")
