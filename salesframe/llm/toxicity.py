"""Toxicity scores by weak supervision.

Many simple voters mark texts: lexicons of insults by theme and language,
patterns, lexicons mined from labelled texts, and the labels themselves. A
generative label model estimates, without trusting any of them, how often each
voter marks toxic and clean texts and which voters repeat each other. Its
posterior labels train a linear classifier on words, which scores every text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm import word_codes as wc
from salesframe.llm.linear import Features, calibrated, fit_logistic, sigmoid, word_features
from salesframe.llm.samples import sample_ids, with_rows

#: Insults by theme; a text with a word of a line gets that line's vote.
LEXICONS = [line.split() for line in """
idiot idiots idiotic moron morons moronic imbecile stupid dumb dumbass fool brainless retard retarded
loser losers worthless useless pathetic failure nobody coward weakling
trash garbage scum filth filthy vermin parasite parasites subhuman
disgusting vile repulsive revolting gross ugly hideous
clown clowns joke freak creep pervert liar hypocrite
bitch bastard asshole ass arse dick prick cunt whore slut
fuck fucking fucked fucker shit shitty bullshit crap damn
idiotisch dummkopf trottel depp arschloch scheiße scheisse hurensohn missgeburt abschaum wertlos erbärmlich widerlich
idiote imbécile crétin connard connasse salope merde pute enculé ordure minable débile dégoûtant
idiota imbécil estúpido gilipollas cabrón puta mierda pendejo basura inútil asqueroso patético
""".strip().split("\n")]
#: Ways to attack someone that no single word shows.
PATTERNS = [
    r"\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
    r"\byou(?: are|'re)? (?:such )?an? (?:\w+ )?(?:idiot|moron|loser|clown|joke|liar|freak|disgrace)\b",
    r"\bi hate (?:you|them|those people)\b",
    r"\b(?:halt die fresse|ferme ta gueule|cállate|cierra la boca|ta gueule)\b",
]
#: Hashed words; texts per label (toxic, clean, none) to learn from; voters that share the mined words.
WORDS = 1 << 20
TRAINING_TEXTS = 3000
MINED_VOTERS = 6


class Model(NamedTuple):
    """Weights of the words that tell, sorted by hash, and an intercept."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float


def telling_words(features: Features, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Columns far more frequent in toxic than in clean texts, beyond what chance explains.

    The chance that all texts with a word were toxic by accident, times the number
    of words tried, has to stay small; a word may occur in few clean texts.
    """
    in_toxic, in_clean = features.spread(toxic), features.spread(clean)
    share = min(0.9, max(toxic.sum(), 1) / max((toxic + clean).sum(), 1))
    both = in_toxic + in_clean
    rate = np.clip(in_toxic / np.maximum(both, 1), 1e-9, 1 - 1e-9)
    surprise = both * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
    tried = max(1, int((both >= 2).sum()))
    return np.flatnonzero((rate > max(0.75, 1.5 * share)) & (surprise > np.log(tried / 0.5)))


def label_model(votes: np.ndarray, known: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """The probability that each text is toxic, from a matrix of votes (texts x voters).

    Expectation maximisation over two rates per voter: how often it marks toxic
    texts, and clean ones. ``known`` has labels (1, 0, or nan); they count as one
    more voter that is wrong in one of a hundred cases. Voters that mark the same
    texts more often than the classes explain share their weight.
    """
    belief = np.where(known == known, np.where(known == 1, 0.99, 0.01), np.where(votes.any(axis=1), 0.5, prior / 2))
    label = np.where(known == known, np.where(known == 1, 1, -1) * np.log(99), 0.0)
    for _ in range(rounds):
        yes, no = belief.sum(), (1 - belief).sum()
        hit = (belief @ votes + 0.5) / (yes + 1)
        false = ((1 - belief) @ votes + 0.05) / (no + 1)
        false = np.minimum(false, hit)  # a vote never speaks for a clean text
        expected = belief[:, None] * hit + (1 - belief)[:, None] * false
        rest = votes - expected
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        alike = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(alike, 1)
        weight = 1 / alike.sum(axis=1)
        evidence = votes * np.log(hit / false) + (1 - votes) * np.log((1 - hit) / (1 - false))
        new = sigmoid(evidence @ weight + label + np.log(prior / (1 - prior)))
        if np.abs(new - belief).max(initial=0) < 1e-4:
            break
        belief = new
    return belief


def without_near_copies(texts: list[str]) -> np.ndarray:
    """Numbers of texts that are no likely copy of an earlier one, by their smallest hashed word pair."""
    least = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
    for p in wc.chunks([len(t) for t in texts]):
        words = wc.text_words(texts[p])
        same = words.owner[1:] == words.owner[:-1]
        pairs = wc.mixed(words.hashes[:-1] + wc.mixed(words.hashes[1:]))[same]
        np.minimum.at(least[p], words.owner[1:][same], pairs)
    _, first = np.unique(least, return_index=True)
    return np.sort(np.concatenate([first, np.flatnonzero(least == np.iinfo(np.uint64).max)[1:]]))


def fit(texts: list[str], labels: np.ndarray) -> Model:
    """Train on texts with labels 1, 0 or nan."""
    apart = without_near_copies(texts)
    texts, labels = [texts[i] for i in apart], labels[apart]
    features = word_features(texts, WORDS)
    toxic, clean = (labels == 1).astype(float), (labels == 0).astype(float)
    column = lambda words: (wc.hash_words(words) % np.uint64(WORDS)).astype(np.int64)

    def marks(columns: np.ndarray) -> np.ndarray:
        chosen = np.zeros(WORDS)
        chosen[columns] = 1
        return features.dot(chosen) > 0

    mined = telling_words(features, toxic, clean)
    voters = [marks(column(lexicon)) for lexicon in LEXICONS]
    voters += [np.array([bool(re.search(p, t.lower())) for t in texts]) for p in PATTERNS]
    voters += [marks(mined[k::MINED_VOTERS]) for k in range(MINED_VOTERS)]
    prior = float(np.clip(toxic.sum() / max(1, (toxic + clean).sum()), 0.01, 0.5))
    belief = label_model(np.column_stack(voters).astype(float), labels, prior)

    # words of the posterior labels, and the lexicons, so that rare insults count too
    told = np.union1d(telling_words(features, belief * (belief > 0.5), (1 - belief) * (belief <= 0.5)), mined)
    used = np.union1d(told, column([w for lexicon in LEXICONS for w in lexicon]))
    place = np.searchsorted(used, features.columns)
    kept = used[np.minimum(place, len(used) - 1)] == features.columns
    small = Features(place[kept], features.owner[kept], len(texts), len(used))
    weights, intercept = fit_logistic(small, belief, np.ones(len(texts)), penalty=1e-4)
    seen = small.spread(np.ones(len(texts))) > 0
    weights[~seen] = np.median(weights[seen & (weights > 0)]) if (seen & (weights > 0)).any() else 4.0
    known = labels == labels
    if 0 < toxic.sum() < known.sum():
        slope, shift = calibrated((small.dot(weights) + intercept)[known], labels[known])
        weights, intercept = weights * slope, intercept * slope + shift
    return Model(used, weights, intercept)


def scores(model: Model, texts: list[str]) -> np.ndarray:
    """The probability that each text is toxic."""
    words = wc.text_words(texts)
    columns = (words.hashes % np.uint64(WORDS)).astype(np.int64)
    place = np.minimum(np.searchsorted(model.words, columns), len(model.words) - 1)
    hit = model.words[place] == columns
    return sigmoid(Features(place[hit], words.owner[hit], len(texts), len(model.words)).dot(model.weights) + model.intercept)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on up to ``TRAINING_TEXTS`` texts of ``docs`` per value of ``labels`` (doc_id, toxic), and as many without."""
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    kinds = docs.select("doc_id").join(marked, "doc_id", "left")
    rows = sorted(with_rows(docs.select("doc_id", "text"), sample_ids(kinds, "toxic", TRAINING_TEXTS)).collect(), key=lambda r: r.doc_id)
    return fit([r.text or "" for r in rows], np.array([np.nan if r.toxic is None else r.toxic for r in rows], float))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the column toxicity, 0 to 1, for each whole ``text``.

    Null and empty texts get the score of a text without any telling word.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("").tolist()
        parts = [scores(held.value, texts[p]) for p in wc.chunks([len(t) for t in texts])]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.withColumn("toxicity", toxicity("text"))
