"""Toxicity by weak supervision: many weak voters, a label model, a linear classifier.

Voters are words and word beginnings that occur, or occur often for the text's
length, mostly in texts marked toxic. Inflected languages show an insult only as
a beginning, which clean words may share once but not often. Each voter votes "toxic" or stays silent. A generative model with a hidden label per
text estimates by expectation-maximisation how often each voter speaks in toxic
and in clean texts. Voters that speak together more than the hidden label
explains (a word and its own beginning) are correlated and share one vote. The
model's posterior labels then train a logistic regression over the same
features, which scores whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.words import block_words, blocks, fold, mix, powers, string_bytes

PREFIXES = (4, 5, 6, 7, 8)  #: bytes of a word's beginning that make a pattern
SAMPLE = 10_000  #: labelled texts used for fitting, at most (in expectation)
VOTERS = 1_000  #: voters kept, strongest first
MIN_TEXTS = 4  #: toxic texts in which a voter must occur
PRECISION = 0.8  #: share of toxic texts among those in which a voter occurs, at least

OFTEN = 250  #: a feature is frequent when it occurs twice, and once in so many words

_TABLE = 1 << 20
_FREQUENT = np.uint64(1)  # lowest bit of a feature's hash: 0 for "occurs", 1 for "is frequent"


@dataclass
class ToxicityModel:
    """Feature hashes in ascending order with their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _word_features(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and word beginnings (letters of any script, case folded), their texts, and the texts' sizes in words."""
    spaced = fold(data[off[0] : off[-1]])
    spaced[_BREAK[spaced]] = 32
    w = block_words(spaced, off - off[0])
    doc = np.repeat(np.arange(len(off) - 1), np.diff(w.first))
    n = w.end - w.start
    hashes, docs = [w.hash], [doc]
    for size in PREFIXES:
        long = np.flatnonzero(n > size)
        start = w.start[long]
        h = np.zeros(len(long), np.uint64)
        for i, p in enumerate(powers(0x100000001B3, size)):
            h += w.data[start + i] * p
        hashes.append(mix(h + np.uint64(size)))
        docs.append(doc[long])
    return np.concatenate(hashes) & ~_FREQUENT, np.concatenate(docs), np.diff(w.first)


_BREAK = np.zeros(256, bool)
_BREAK[[i for i in range(128) if not chr(i).isalnum()]] = True


def _presence(data: np.ndarray, off: np.ndarray, features: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of a block; with ``features``, their indexes in it only."""
    h, doc, words = _word_features(data, off)
    if features is not None:
        maybe = np.zeros(_TABLE, bool)
        maybe[(features >> _FREQUENT) & np.uint64(_TABLE - 1)] = True
        hit = maybe[(h >> _FREQUENT) & np.uint64(_TABLE - 1)]
        h, doc = h[hit], doc[hit]
    order = np.lexsort((h, doc))
    h, doc = h[order], doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    times = np.diff(np.append(np.flatnonzero(new), len(h)))
    h, doc = h[new], doc[new]
    often = (times > 1) & (times * OFTEN >= words[doc])
    h, doc = np.concatenate([h, h[often] | _FREQUENT]), np.concatenate([doc, doc[often]])
    if features is None:
        return doc, h
    at = np.minimum(np.searchsorted(features, h), max(len(features) - 1, 0))
    same = features[at] == h if len(features) else np.zeros(len(h), bool)
    pair = np.sort(doc[same] * max(len(features), 1) + at[same])
    return pair // max(len(features), 1), pair % max(len(features), 1)


def _count_features(batches):
    """Per block: in how many texts each feature occurs."""
    for batch in batches:
        data, off = string_bytes(batch.column(0))
        for a, b in blocks(off):
            keys, texts = np.unique(_presence(data, off[a : b + 1])[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(texts)], ["feature", "texts"])


def _votes(features: np.ndarray):
    """Each text's voters, as indexes, and its label."""

    def run(batches):
        for batch in batches:
            data, off = string_bytes(batch.column(0))
            for a, b in blocks(off):
                doc, at = _presence(data, off[a : b + 1], features)
                counts = np.bincount(doc, minlength=b - a)
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(at, pa.int32()))
                yield pa.RecordBatch.from_arrays([lists, batch.column(1).slice(a, b - a)], ["votes", "toxic"])

    return run


def label_model(votes: np.ndarray, strength: np.ndarray, prior: float, rounds: int = 20) -> np.ndarray:
    """Posterior toxicity of each text.

    ``votes`` is texts x voters (0 or 1), ``strength`` a first guess at the
    share of each voter's texts that are toxic, ``prior`` the share of all texts
    that are. A voter that stays silent says nothing about a text. Correlation
    is measured between what the hidden label leaves unexplained; a voter that
    moves with k others counts for 1 / (1 + k).
    """
    spoken = votes.mean(0)
    guess = high, low = strength * spoken / prior, (1 - strength) * spoken / (1 - prior)
    share = np.ones(votes.shape[1])
    posterior = np.full(len(votes), prior)
    for i in range(rounds):
        score = np.log(prior / (1 - prior)) + votes @ (share * np.log(np.clip(high, 1e-6, 1) / np.clip(low, 1e-6, 1)))
        new = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        if i and np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
        # half of the first guess stays in, so that rounds can't drift to another meaning of the label
        high = (posterior @ votes / posterior.sum() + guess[0]) / 2
        low = ((1 - posterior) @ votes / (1 - posterior).sum() + guess[1]) / 2
        if i == 0:
            rest = votes - np.outer(posterior, high) - np.outer(1 - posterior, low)
            rest /= np.maximum(np.sqrt((rest**2).sum(0)), 1e-9)
            alike = rest.T @ rest
            share = 1 / np.maximum((alike * (alike > 0.5)).sum(0), 1)
    return posterior


def fit(texts: DataFrame, sample: int = SAMPLE, voters: int = VOTERS) -> ToxicityModel:
    """Fit on ``text, toxic`` (0 or 1); at most about ``sample`` rows are used.

    Rows with a null text or label are left out. Without toxic rows the model
    scores every text near 0.
    """
    texts = texts.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("double").alias("toxic"))
    rows, bad = texts.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not rows or not bad:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -10.0)
    if rows > sample:
        texts = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * sample / rows))
    counts = texts.where("toxic = 1").select("text").mapInArrow(_count_features, "feature long, texts long")
    counts = counts.groupBy("feature").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= MIN_TEXTS)
    best = counts.orderBy(F.desc("texts"), "feature").limit(100 * voters).toPandas()
    candidates = np.sort(best["feature"].to_numpy().astype(np.int64).view(np.uint64))
    seen = _count_votes(texts, candidates)
    lift = (seen[1] + 0.5) / (seen[0] + seen[1] + 0.5 + 0.5 * rows / bad)
    keep = np.flatnonzero((lift > max(PRECISION, bad / rows)) & (seen[1] >= MIN_TEXTS))
    keep = np.sort(keep[np.argsort(-lift[keep] * np.log1p(seen[1][keep]), kind="stable")][:voters])
    features, lift = candidates[keep], lift[keep]
    if not len(features):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(bad / max(rows - bad, 1))))
    found = texts.mapInArrow(_votes(features), "votes array<int>, toxic double").toPandas()
    votes = np.zeros((len(found), len(features) + 1), np.float32)
    for i, x in enumerate(found["votes"]):
        votes[i, x] = 1
    # a text on which every voter is silent gets the vote of one more voter
    votes[:, -1] = votes.sum(1) == 0
    silent = votes[:, -1] > 0
    lift = np.append(lift, (found["toxic"][silent].sum() + 0.5) / (silent.sum() + 1))
    return _classifier(texts.sparkSession, found["votes"], label_model(votes, lift, bad / rows), features)


def _count_votes(texts: DataFrame, features: np.ndarray) -> np.ndarray:
    """Clean and toxic texts in which each feature occurs (2 x features)."""

    def run(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            data, off = string_bytes(batch.column(0))
            total = np.zeros((2, len(features)), np.int64)
            for a, b in blocks(off):
                doc, at = _presence(data, off[a : b + 1], features)
                np.add.at(total, (toxic[a:b][doc].astype(int), at), 1)
            some = np.flatnonzero(total.sum(0))
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[0][some]), pa.array(total[1][some])], ["at", "clean", "toxic"])

    found = texts.mapInArrow(run, "at long, clean long, toxic long").groupBy("at").agg(F.sum("clean"), F.sum("toxic")).toPandas().to_numpy(np.int64)
    out = np.zeros((2, len(features)), np.int64)
    out[:, found[:, 0]] = found[:, 1:].T
    return out


def _classifier(spark, lists, posterior: np.ndarray, features: np.ndarray) -> ToxicityModel:
    """Logistic regression on posterior labels: each text counts for both labels, by their probability."""
    rows = [([int(i) for i in x], label, float(w)) for x, p in zip(lists, posterior, strict=True) for label, w in ((1.0, p), (0.0, 1 - p)) if w > 1e-3]
    size = len(features)
    vector = F.udf(lambda at: Vectors.sparse(size, at, [1.0] * len(at)), VectorUDT())
    table = spark.createDataFrame(rows, "votes array<int>, label double, weight double").select(vector("votes").alias("features"), "label", "weight")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False, maxIter=50).fit(table)
    return ToxicityModel(features, np.array(model.coefficients.toArray()), float(model.intercept))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 in ``out``, from whole texts.

    Null and empty texts have no features and get the score of the intercept. A
    column already named ``out`` is replaced.
    """
    docs = docs.drop(out)

    def score_texts(texts: pa.Array) -> pa.Array:
        data, off = string_bytes(texts)
        margin = np.full(len(off) - 1, model.intercept)
        for a, b in blocks(off):
            doc, slot = _presence(data, off[a : b + 1], model.features)
            if len(doc):
                margin[a:b] += np.bincount(doc, model.weights[slot], b - a)
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    return docs.withColumn(out, F.arrow_udf(score_texts, "double")(F.col(text_col).cast("string")))
