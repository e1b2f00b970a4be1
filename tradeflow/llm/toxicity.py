"""Toxicity of texts by compression distance.

Each window of a text is compressed with two pairs of zstandard dictionaries:

* One dictionary is trained on toxic text and one on ordinary text.  They tell apart the phrases of
  either kind, also those made of ordinary words.
* Two more share the body trained on ordinary text.  One also holds the vocabulary that marks toxic
  text, the other neutral filler of the same length, so that a window's two compressed lengths
  differ only if it uses that vocabulary, also in parts of words that were never seen whole.

How many windows of a text differ, and by how much, is turned into a score between 0 and 1 by a
logistic calibration on labelled texts that the dictionaries were not trained on.

The model learns from a bounded sample of labelled rows (``SAMPLE_TOXIC``,
``SAMPLE_ORDINARY`` and ``SAMPLE_CHARS``).  Scores cover every whole text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_TOXIC = 2500
SAMPLE_ORDINARY = 5000
"""Most labelled rows of each class that the model learns from."""
SAMPLE_CHARS = 50_000
"""Longer texts are left out of the sample, which keeps it below a few hundred MB."""

WINDOW, STEP = 48, 34
BODY_BYTES = 30_000
LEVEL = 3
LEAST_EVIDENCE = 5.0
"""Standard errors by which a word must be more frequent in toxic text."""
WORD = re.compile(r"[^\W\d_]+")


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, level=LEVEL, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _contexts(texts: list[str]) -> dict[str, int]:
    """For each word, in how many different surroundings it stands: copies of a text count once."""
    before, after = defaultdict(set), defaultdict(set)
    for text in texts:
        words = ["", *WORD.findall(text.lower()), ""]
        for left, word, right in zip(words, words[1:], words[2:]):
            before[word].add(left)
            after[word].add(right)
    return {word: min(len(before[word]), len(after[word])) for word in before}


def _marking_words(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words more frequent in toxic than in ordinary text beyond chance, weakest first."""
    in_toxic, in_ordinary = _contexts(toxic), _contexts(ordinary)
    all_toxic, all_ordinary = sum(in_toxic.values()), max(1, sum(in_ordinary.values()))
    found = []
    for word, count in in_toxic.items():
        other = in_ordinary.get(word, 0)
        share = (count + other) / (all_toxic + all_ordinary)
        error = np.sqrt(share * (1 - share) * (1 / all_toxic + 1 / all_ordinary)) or 1.0
        evidence = (count / all_toxic - other / all_ordinary) / error
        if evidence >= LEAST_EVIDENCE:
            found.append((evidence, word))
    return [word for _, word in sorted(found)]


def _body(texts: list[str]) -> bytes:
    """Dictionary content trained on texts of one kind; with too little text to train on, the text itself."""
    samples = [text.lower().encode() for text in texts]
    try:
        return zstandard.train_dictionary(BODY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-BODY_BYTES:]


@dataclass
class ToxicityModel:
    """Pairs of a toxic and an ordinary dictionary and the calibration of their differences; small enough for any task."""

    pairs: list[tuple[bytes, bytes]]
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def features(self, texts: list[str]) -> np.ndarray:
        return np.hstack([self._differences(texts, *pair) for pair in self.pairs])

    @staticmethod
    def _differences(texts: list[str], with_toxic: bytes, with_ordinary: bytes) -> np.ndarray:
        toxic, ordinary = _compressor(with_toxic).compress, _compressor(with_ordinary).compress
        rows = []
        for text in texts:
            data = text.lower().encode()
            windows = (data[k:k + WINDOW] for k in range(0, max(1, len(data) - WINDOW + STEP), STEP))
            gains = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows])
            top = np.sort(np.partition(gains, -min(5, len(gains)))[-5:])[::-1]
            reached = (gains[:, None] >= np.arange(1, 11)).sum(axis=0)
            rows.append(np.concatenate([top, np.zeros(5 - len(top)), np.log1p(reached), reached / len(gains),
                                        [np.log(len(gains)), gains.mean()]]))
        return np.array(rows).reshape(len(texts), -1)

    def scores(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        inputs = (self.features(texts) - self.center) / self.scale
        return 1 / (1 + np.exp(-np.clip(inputs @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights, and the intercept last, of a logistic regression with unit ridge penalty."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - labels) + weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def fit_texts(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Train on every other text of each class and calibrate on the rest.

    With a class missing, every text gets the share of toxic ones as its score (0 without labels).
    """
    marks = (" " + " ".join(_marking_words(toxic[::2], ordinary[::2])) + " ").encode()
    filler = np.random.default_rng(0).integers(128, 192, len(marks)).astype(np.uint8).tobytes()
    body = _body(ordinary[::2] or toxic[::2] or ["text"])
    pairs = [(_body(toxic[::2] or ["text"]), body), (body + marks, body + filler)]
    model = ToxicityModel(pairs, np.zeros(1), np.ones(1), np.zeros(1))
    held = toxic[1::2] + ordinary[1::2]
    labels = np.repeat([1.0, 0.0], [len(toxic[1::2]), len(ordinary[1::2])])
    if len(np.unique(labels)) < 2:
        share = np.clip(len(toxic) / max(1, len(toxic) + len(ordinary)), 1e-9, 1 - 1e-9)
        model.weights = np.append(np.zeros(27 * len(pairs)), np.log(share / (1 - share)))
        return model
    inputs = model.features(held)
    model.center, model.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    model.weights = _logistic((inputs - model.center) / model.scale, labels)
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic of 0, 1 or null).

    The sample is the rows of least hash of each class, so it does not depend on row order.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for label, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_ORDINARY))]
    texts = documents.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
    rows = (texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").dropDuplicates(["doc_id"])
            .orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "toxic").collect())
    return fit_texts([r.text for r in rows if r.toxic], [r.text for r in rows if not r.toxic])


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Score of a text column between 0 and 1; a null text scores as an empty one."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores(batch.fillna("").tolist()))
    return score(text)
