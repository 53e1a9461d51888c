"""Toxicity by multiple-instance learning.

Only whole documents are labelled. Each sentence gets a score from its words,
``p = sigmoid(bias + sum of weights)``, with weights for whole words and for
the beginnings of words, which inflected forms share. A document is toxic if any
sentence is: ``1 - product(1 - p)``, the noisy-or. The weights are trained
through the noisy-or from document labels, and the sentence scores then tell
where the offending sentences are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.sharing import share, shared_value
from millrace.llm.text_arrays import byte_table, mix, runs, slices, words

# Labelled documents used for training, chosen by hash: at most this many, none
# longer than LONGEST_BYTES, and no more once they have SAMPLE_BYTES together.
SAMPLE_DOCUMENTS = 6_000
LONGEST_BYTES = 1 << 20
SAMPLE_BYTES = 64 << 20
# A word or beginning carries weight only if it is in so many sampled texts,
# and in toxic ones more often than chance allows, by so many standard deviations.
LEAST_DOCUMENTS = 5
LEAST_EXCESS = 5.0
# Lengths in bytes of the beginnings of words.
STEMS = (4, 5, 6)
STEPS = 200
RATE = 0.1
PENALTY = 1e-5

# Words are runs of ASCII letters and of the bytes of all other scripts.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())
ENDS = np.isin(np.arange(256), list(b".!?\n"))
WORD_VALUES = byte_table(SEPARATORS)


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the sentences in a slice of texts."""
    return runs(~ENDS[data], offsets)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(places, hashes)`` of the words of a slice and of their beginnings."""
    starts, ends, found = words(data, offsets, WORD_VALUES)
    places, hashes = [starts], [found]
    for size in STEMS:
        longer = starts[ends - starts >= size]
        stem = np.full(len(longer), size, np.uint64)
        for i in range(size):
            stem = mix(stem + WORD_VALUES[data[longer + i]])
        places.append(longer)
        hashes.append(stem)
    return np.concatenate(places), np.concatenate(hashes)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityModel:
    def __init__(self, hashes: np.ndarray, weights: np.ndarray, bias: float):
        self.hashes, self.weights, self.bias = hashes, weights, bias

    def sentence_scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(starts, ends, scores)`` of all sentences of a slice."""
        starts, ends = sentences(data, offsets)
        at, found = features(data, offsets)
        place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        hit = self.hashes[place] == found
        sentence = np.searchsorted(starts, at[hit], "right") - 1
        total = np.bincount(sentence, self.weights[place[hit]], len(starts))
        return starts, ends, sigmoid(total + self.bias)

    def document_scores(self, texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        for first, data, offsets in slices(texts):
            starts, _, p = self.sentence_scores(data, offsets)
            document = np.searchsorted(offsets, starts, "right") - 1
            scores[first : first + len(offsets) - 1] = -np.expm1(np.bincount(document, np.log1p(-p), len(offsets) - 1))
        return scores


def telling_features(texts: pa.Array, label: np.ndarray) -> np.ndarray:
    """Sorted hashes of the features found more often in toxic texts than
    chance allows."""
    tallies = [np.zeros((3, 0))]
    hashes = [np.zeros(0, np.uint64)]
    for first, data, offsets in slices(texts):
        at, found = features(data, offsets)
        document = np.searchsorted(offsets, at, "right") - 1
        feature, word = np.unique(found, return_inverse=True)
        # Each feature counts once in a document.
        word, document = np.divmod(np.unique(word * len(offsets) + document), len(offsets))
        many = np.bincount(word, minlength=len(feature))
        tallies.append(np.stack([many, np.bincount(word, label[first + document], len(feature))]))
        hashes.append(feature)
    feature, word = np.unique(np.concatenate(hashes), return_inverse=True)
    many, bad = (np.bincount(word, np.concatenate([t[i] for t in tallies]), len(feature)) for i in (0, 1))
    rate = np.clip(label.mean() if len(label) else 0.5, 1e-3, 1 - 1e-3)
    return feature[(many >= LEAST_DOCUMENTS) & (bad - many * rate >= LEAST_EXCESS * np.sqrt(many * rate * (1 - rate)))]


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Train on documents with labels 0 and 1 by gradient descent (Adam) on
    the likelihood of the noisy-or, with a penalty on large weights."""
    label = toxic.astype(float)
    vocabulary = telling_features(texts, label)
    if not len(vocabulary):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), -5.0)
    pairs, sentence_document, done = [], [], 0
    for first, data, offsets in slices(texts):
        starts, _ = sentences(data, offsets)
        at, found = features(data, offsets)
        word = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
        hit = vocabulary[word] == found
        sentence = np.searchsorted(starts, at[hit], "right") - 1
        # Each feature counts once in a sentence.
        word, sentence = np.divmod(np.unique(word[hit] * (len(starts) + 1) + sentence), len(starts) + 1)
        pairs.append(np.stack([word, sentence + done]))
        sentence_document.append(np.searchsorted(offsets, starts, "right") - 1 + first)
        done += len(starts)
    document = np.concatenate(sentence_document)
    word, sentence = np.concatenate(pairs, axis=1)
    # The last parameter is the bias. It starts low: most sentences are clean.
    theta = np.append(np.zeros(len(vocabulary)), -5.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        p = sigmoid(np.bincount(sentence, theta[word], len(document)) + theta[-1])
        clean = np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(label))
        any_ = np.clip(-np.expm1(clean), 1e-9, 1)
        # d(-log likelihood) / d(sentence's sum of weights)
        slope = p * np.where(label > 0, 1 - 1 / any_, 1.0)[document]
        gradient = np.append(np.bincount(word, slope[sentence], len(vocabulary)), slope.sum()) / max(1, len(label))
        gradient[:-1] += PENALTY * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        # Words are evidence of toxicity, never against it.
        np.maximum(theta[:-1], 0, out=theta[:-1])
    return ToxicityModel(vocabulary, theta[:-1], theta[-1])


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``documents`` (``id``, ``text``) with ``labels`` (``id``,
    ``toxic`` 0 or 1), on a sample that is bounded in number and size.
    Without labelled documents every text scores low."""
    order = F.xxhash64(F.col("id").cast("string"))
    chosen = labels.where("toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(order, "id").limit(SAMPLE_DOCUMENTS)
    texts = documents.select("id", "text").where(F.octet_length("text") <= LONGEST_BYTES)
    # At most SAMPLE_DOCUMENTS rows without their texts, so one task adds them up.
    sizes = texts.select("id", F.octet_length("text").cast("long").alias("size")).join(F.broadcast(chosen), "id")
    total = F.sum("size").over(Window.orderBy(order, "id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    taken = sizes.withColumn("total", total).where(F.col("total") <= SAMPLE_BYTES).select("id", "toxic").distinct()
    rows = texts.join(F.broadcast(taken), "id").select("id", "text", "toxic")
    table = rows.toArrow().sort_by("id")
    return fit(table["text"].combine_chunks().cast(pa.large_string()), table["toxic"].to_numpy())


def toxicity(model: ToxicityModel, df: DataFrame, text: Column) -> Column:
    """The noisy-or score (0 to 1) of each whole text; null and empty texts
    score 0."""
    shared = share(df.sparkSession, model)

    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared_value(shared).document_scores(pa.array(texts, pa.large_string())))

    return F.pandas_udf(scored, "double")(text)


def offending_sentences(model: ToxicityModel, df: DataFrame, text: Column, threshold: float = 0.5) -> Column:
    """The sentences that score at least ``threshold``, as an array of structs
    ``sentence, score`` in the order of the text; null texts have none."""
    shared = share(df.sparkSession, model)

    def located(texts: pd.Series) -> pd.Series:
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, data, offsets in slices(pa.array(texts, pa.large_string())):
            starts, ends, scores = shared_value(shared).sentence_scores(data, offsets)
            for i in np.flatnonzero(scores >= threshold):
                row = first + int(np.searchsorted(offsets, starts[i], "right")) - 1
                sentence = data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace").strip()
                rows[row].append({"sentence": sentence, "score": float(scores[i])})
        return pd.Series(rows)

    return F.pandas_udf(located, "array<struct<sentence: string, score: double>>")(text)
