"""Toxicity by compression distance: which dictionary compresses a text better?

Two zstandard dictionaries are trained, one on ordinary text and one on what sets toxic text
apart, which takes the place of the least useful part of the first.  A document is cut into short windows and every window is compressed with
both; where the toxic dictionary saves bytes, the window resembles toxic text.  A logistic
curve over these savings, fitted on labelled documents that the dictionaries have not seen,
turns them into a score with its threshold at 0.5.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from civicpay.llm.common import adding, whole_text

WINDOW = 64
ORDINARY_BYTES = 17408
TOXIC_BYTES = 1500
# The bound on labelled documents of each class that a model is fitted on.
SAMPLE = 4000
# Parameters of the COVER trainer: segment length and how much text must match within it.
SEGMENT, MATCH = 20, 6
# A trained dictionary starts with tables of about this size, which are of no use as content.
HEADER = 200
_words = re.compile(r"\S+").findall


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """The content of a trained dictionary, or the samples themselves where they are too few to train on."""
    samples = [s for s in samples if len(s) >= 8]
    if sum(map(len, samples)) < 10 * size or len(samples) < 10:
        return b"".join(samples)[-size:]
    return zstandard.train_dictionary(size, samples, k=SEGMENT, d=MATCH).as_bytes()[HEADER:]


def _distinctive(texts: list[str], others: list[str]) -> list[bytes]:
    """What is left of ``texts`` with only the words that are far more usual there than in ``others``."""
    here, there = Counter(), Counter()
    for counts, side in ((here, texts), (there, others)):
        for text in side:
            counts.update(set(_words(text)))
    least = max(2, 0.02 * len(texts))
    keep = {w for w, n in here.items()
            if n >= least and n * len(others) >= 8 * (there[w] + 0.5) * len(texts)}
    return [" ".join(["", *(w for w in _words(text) if w in keep), ""]).encode() for text in texts]


class CompressionModel:
    """Two dictionaries and the weights of the curve over their savings; small enough to ship."""

    def __init__(self, ordinary: bytes, toxic: bytes, window: int = WINDOW):
        # The most useful part of a dictionary comes last.  Both share it and are of equal length.
        self.contents = [ordinary, toxic + ordinary[min(len(toxic), len(ordinary)):]]
        self.window = window
        self.center, self.scale, self.weights = np.zeros(6), np.ones(6), np.zeros(7)
        self._compressors = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def _open(self) -> list:
        if self._compressors is None:
            self._compressors = []
            for content in self.contents:
                params = zstandard.ZstdCompressionParameters.from_level(
                    9, source_size=4 * self.window, dict_size=len(content), min_match=5,
                    strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=0, write_checksum=0, write_dict_id=0)
                trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                trained.precompute_compress(compression_params=params)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=trained, compression_params=params).compress)
        return self._compressors

    def savings(self, text: str) -> np.ndarray:
        """Six figures on how many bytes the toxic dictionary saves in the windows of a whole text."""
        ordinary, toxic = self._open()
        data, step = text.lower().encode("utf-8", "replace"), self.window
        saved = np.array([len(ordinary(part)) - len(toxic(part)) for part in
                          (data[i:i + step] for i in range(0, len(data), step))] or [0])
        top = np.sort(np.concatenate([saved, [0, 0, 0]]))[::-1]
        return np.array([saved.mean(), top[0], top[1], top[2], np.log1p((saved >= 3).sum()), np.log1p(len(saved))])

    def fit(self, figures: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve by Newton's method with a small ridge."""
        self.center, self.scale = figures.mean(axis=0), figures.std(axis=0) + 1e-6
        x = np.column_stack([(figures - self.center) / self.scale, np.ones(len(figures))])
        w = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (p - toxic) + w)
        self.weights = w

    def scores(self, texts) -> np.ndarray:
        """A score from 0 to 1 for each text."""
        if not len(texts):
            return np.zeros(0)
        x = (np.array([self.savings(text) for text in texts]) - self.center) / self.scale
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def train_model(toxic: list[str], ordinary: list[str], window: int = WINDOW) -> CompressionModel:
    """Train dictionaries on two thirds of each class and fit the curve on the rest.

    Without examples of both classes nothing can be told apart, and every text scores low.
    """
    sides = [[text.lower() for text in side] for side in (ordinary, toxic)]
    learn = [[t for i, t in enumerate(side) if i % 3] for side in sides]
    held = [[t for i, t in enumerate(side) if not i % 3] for side in sides]
    model = CompressionModel(_dictionary([t.encode("utf-8", "replace") for t in learn[0]], ORDINARY_BYTES),
                             _dictionary(_distinctive(*learn[::-1]), TOXIC_BYTES), window)
    if all(held):
        model.fit(np.array([model.savings(t) for side in held for t in side]),
                  np.repeat([0.0, 1.0], [len(side) for side in held]))
    else:
        model.weights[-1] = -5
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> CompressionModel:
    """Fit on at most ``sample`` labelled documents of each class, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1; rows with anything else are left out).
    """
    sides = []
    for toxic in (1, 0):
        chosen = (labels.filter(F.col("toxic") == toxic).select("doc_id").dropna().distinct()
                        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
        sides.append([row[0] for row in docs.select("doc_id", whole_text()).join(F.broadcast(chosen), "doc_id")
                      .orderBy(F.xxhash64("doc_id"), "doc_id").select("text").collect()])
    return train_model(*sides)


def toxicity(model: CompressionModel) -> Column:
    """The score of column ``text``, from 0 to 1; a missing text counts as empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return scored(whole_text())


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept from training: a fifth of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


@adding("held_out", "score")
def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Add score and held_out to ``docs``; only labels of rows that are not held out are learnt from.

    Every row is returned, with repeated and missing ids too.  An empty table stays empty.
    """
    model = fit_toxicity(docs, labels.filter(~held_out()), sample)
    return docs.withColumns({"held_out": held_out(), "score": toxicity(model)})
