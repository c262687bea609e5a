"""Language identification with a string kernel.

Two texts are as alike as their sets of character n-grams of several lengths (a
blended spectrum, presence only). Kernel values against a few landmark texts
give every text a short Nyström vector; kernel ridge regression, one language
against the rest, is linear in it. Scoring a batch of texts is two matrix
products, so all texts are scored where they are read.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm import word_codes as wc
from salesframe.llm.samples import sample_ids, with_rows

LENGTHS = (1, 2, 3)
#: Hashed n-grams; texts are compared by which of these they hold.
GRAMS = 1 << 13
#: Training texts and landmarks per language.
TRAINING_TEXTS = 500
LANDMARKS = 40
RIDGE = 1e-3
#: Random letters are about this much like a language, compared with a text in it.
CHANCE = 0.3
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray
    whiten: np.ndarray
    weights: np.ndarray
    #: The language of each landmark, and how like those of its language a training text is on average.
    landmark_of: np.ndarray
    usual: float


def gram_presence(texts: list[str]) -> np.ndarray:
    """A row per text, 1 for each hashed n-gram of letters that it holds, scaled to length one.

    Letters are lower-cased; every other character counts as a blank.
    """
    codes, bounds = wc.code_points([f" {t.lower()} " for t in texts])
    letters = np.where(wc.letter_number_symbol()[codes] == wc.LETTER, codes, np.uint32(32)).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    seen = np.zeros((len(texts), GRAMS), np.float32)
    grams = np.zeros(len(letters), np.uint64)
    for k in range(max(LENGTHS)):
        n = len(letters) - k
        grams = (grams[:n] + letters[k:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
        if k + 1 in LENGTHS:
            within = owner[:n] == owner[k:]
            seen[owner[:n][within], (grams[within] >> np.uint64(7)) % np.uint64(GRAMS)] = 1
    return seen / np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def fit(texts: list[str], languages: list[str]) -> Model:
    """Train on labelled texts; a fixed number of the first of each language are landmarks."""
    names = sorted(set(languages))
    of = np.array([names.index(x) for x in languages])
    presence = np.concatenate([gram_presence(texts[p]) for p in wc.chunks([len(t) + 2000 for t in texts])])
    chosen = np.concatenate([np.flatnonzero(of == k)[:LANDMARKS] for k in range(len(names))])
    landmarks = presence[chosen]
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    kernel = presence @ landmarks.T
    x = np.column_stack([kernel @ whiten, np.ones(len(texts))])
    share = 1 / np.bincount(of)[of]  # languages count alike, however many texts they have
    y = np.where(of[:, None] == np.arange(len(names)), 1.0, -1.0)
    gram = (x * share[:, None]).T @ x + RIDGE * np.eye(x.shape[1])
    weights = np.linalg.solve(gram, (x * share[:, None]).T @ y)
    usual = float(likeness(kernel, of[chosen], of).mean())
    return Model(names, landmarks, whiten.astype(np.float32), weights, of[chosen], usual)


def likeness(kernel: np.ndarray, landmark_of: np.ndarray, language: np.ndarray) -> np.ndarray:
    """The median kernel value of each text and the landmarks of its language; a few odd landmarks do not matter."""
    found = np.zeros(len(kernel))
    for k in np.unique(language):
        found[language == k] = np.median(kernel[language == k][:, landmark_of == k], axis=1)
    return found


def predict(model: Model, texts: list[str]) -> tuple[list[str], list[float]]:
    """The language of each text and how sure that is, from 0 to 1.

    That is the lead over the runner-up, 0 for a tie and 1 for the lead that
    training asks for, but no more than the text's likeness to its language, 0 for
    random letters and 1 for a usual training text: a text in another language can
    be far more like one known language than the others. Neither depends on the
    number of languages.
    """
    kernel = gram_presence(texts) @ model.landmarks.T
    x = kernel @ model.whiten
    scores = x @ model.weights[:-1] + model.weights[-1]
    best = scores.argmax(axis=1)
    alike = likeness(kernel, model.landmark_of, best) / model.usual
    sure = np.clip((alike - CHANCE) / (1 - CHANCE), 0, 1)
    if len(model.languages) > 1:
        second, first = np.partition(scores, -2, axis=1)[:, -2:].T
        sure = np.minimum(sure, (first - second) / 2)
    known = [has_letter(t) for t in texts]
    return (
        [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
        [float(s) if k else 0.0 for s, k in zip(sure, known)],
    )


def train(labelled: DataFrame) -> Model | None:
    """Fit on up to ``TRAINING_TEXTS`` texts per language of ``labelled`` (doc_id, text, lang).

    Rows without a language or letters teach nothing; None if no row is left.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    ids = sample_ids(labelled.where("lang is not null"), "lang", TRAINING_TEXTS).select("doc_id")
    rows = sorted(with_rows(usable.select("doc_id", "text", "lang"), ids).collect())
    return fit([r.text for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """All columns of ``docs`` and lang_pred and lang_score of its whole ``text``.

    A null text, one without a letter, and every text when there is no model, is
    ``und`` with score 0. Columns of ``docs`` with these two names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        texts, names, scores = texts.fillna("").tolist(), [], []
        for part in wc.chunks([len(t) + 2000 for t in texts]):
            some = texts[part]
            found = predict(held.value, some) if held.value else ([UNKNOWN] * len(some), [0.0] * len(some))
            names += found[0]
            scores += found[1]
        return pd.DataFrame({"lang": names, "score": scores})

    docs = docs.drop("lang_pred", "lang_score").withColumn("_found", language("text"))
    return docs.withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")}).drop("_found")
