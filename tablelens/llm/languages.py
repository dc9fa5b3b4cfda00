"""Language of a text: first its family, then the language within the family.

Texts become square roots of hashed letter-trigram shares. Linear support vector
machines, fitted one against the rest, choose the family; machines fitted one
against one choose between the languages of that family, which are close to each
other and need boundaries of their own.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.llm.words import LOWER, blocks, string_bytes

SIZE = 2048  #: hashed trigrams
SAMPLE = 600  #: texts of each language used for fitting, at most (in expectation)
UNKNOWN = "und"

#: Families of languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "sr", "hr", "bs", "sl", "mk", "pl", "cs", "sk"),
    "semitic": ("ar", "he", "am"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "gu", "pa", "ne"),
    "turkic": ("tr", "az", "kk", "uz", "ky"),
    "uralic": ("fi", "et", "hu"),
}


@dataclass
class LanguageModel:
    """Languages by family, and the weights (intercept last) of each machine."""

    families: dict[str, list[str]]
    family: dict[str, np.ndarray] = field(default_factory=dict)
    pair: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)


def features(data: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Unit vectors of trigram shares (texts x SIZE) of a block; white space, digits and signs count as one blank."""
    text = _LETTER[data[off[0] : off[-1]]].astype(np.uint32)
    off = off - off[0]
    out = np.zeros((len(off) - 1, SIZE), np.float32)
    if len(text) < 3:
        return out
    h = (text[:-2] * np.uint32(0x9E3779B1) + text[1:-1] * np.uint32(0x85EBCA77) + text[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    slot = (h >> np.uint32(21)).astype(np.int64)
    for i in range(len(out)):
        n = np.bincount(slot[off[i] : max(off[i], off[i + 1] - 2)], minlength=SIZE)
        out[i] = np.sqrt(n / max(n.sum(), 1))
    return out


_LETTER = LOWER.copy()
_LETTER[[i for i in range(128) if not chr(i).isalpha()]] = 32


def _vectors(batches):
    for batch in batches:
        data, off = string_bytes(batch.column(1))
        for a, b in blocks(off):
            x = features(data, off[a : b + 1])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * SIZE, pa.int32()), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], ["lang", "features"])


def _machine(table: DataFrame, label) -> np.ndarray:
    model = LinearSVC(regParam=1e-4, maxIter=40, standardization=False).fit(table.select("features", label.cast("double").alias("label")))
    return np.append(model.coefficients.toArray(), model.intercept)


def fit(texts: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on ``text, lang``; about ``sample`` texts of each language are used, whole.

    Rows with a null text or language are left out. One language alone needs no
    machine; without any, every text is ``und``.
    """
    texts = texts.where("text is not null and lang is not null and length(trim(text)) > 0").select("lang", "text")
    counts = {r.lang: r.n for r in texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        home = next((f for f, known in FAMILIES.items() if lang.lower().split("-")[0] in known), lang)
        families.setdefault(home, []).append(lang)
    model = LanguageModel(families)
    if len(counts) < 2:
        return model
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(1_000_000 * min(1, sample / n)))])
    picked = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")])
    table = picked.mapInArrow(_vectors, "lang string, features array<float>").select("lang", array_to_vector("features").alias("features")).persist()
    if len(families) > 1:
        names = list(families)
        for name in names[: 1 if len(names) == 2 else None]:
            model.family[name] = _machine(table, F.col("lang").isin(families[name]))
        if len(names) == 2:
            model.family[names[1]] = -model.family[names[0]]
    for langs in families.values():
        for a, b in itertools.combinations(langs, 2):
            model.pair[a, b] = _machine(table.where(F.col("lang").isin(a, b)), F.col("lang") == a)
    table.unpersist()
    return model


def _decide(x: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and confidence of each feature vector."""
    sure = lambda m: 1 / (1 + np.exp(-np.clip(3 * m, -50, 50)))
    names = list(model.families)
    margin = np.stack([x @ model.family[f][:-1] + model.family[f][-1] for f in names], 1) if model.family else np.zeros((len(x), 1))
    best = margin.argmax(1)
    score = sure(margin.max(1)) if model.family else np.ones(len(x))
    lang = np.empty(len(x), object)
    for k, name in enumerate(names):
        rows = np.flatnonzero(best == k)
        langs = model.families[name]
        wins, total = np.zeros((2, len(rows), len(langs)))
        for (i, a), (j, b) in itertools.combinations(enumerate(langs), 2):
            m = x[rows] @ model.pair[a, b][:-1] + model.pair[a, b][-1]
            wins[:, i] += m > 0
            wins[:, j] += m <= 0
            total[:, i] += m
            total[:, j] -= m
        # most duels won; a tie goes to the larger sum of margins
        pick = (wins + 0.5 * np.tanh(total / max(len(langs), 1)) / 2).argmax(1)
        lang[rows] = np.array(langs, object)[pick]
        if len(langs) > 1:
            score[rows] *= sure(total[np.arange(len(rows)), pick] / (len(langs) - 1))
    return lang, score


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), judged on whole texts.

    Null texts and texts without letters are ``und`` with score 0. Columns
    already named lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    docs = docs.withColumn(text_col, F.col(text_col).cast("string"))
    at = docs.columns.index(text_col)
    schema = docs.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema

    def run(batches):
        for batch in batches:
            data, off = string_bytes(batch.column(at))
            lang, score = np.full(len(off) - 1, UNKNOWN, object), np.zeros(len(off) - 1)
            letters = pc.match_substring_regex(batch.column(at), r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            for a, b in blocks(off):
                if model.families:
                    lang[a:b], score[a:b] = _decide(features(data, off[a : b + 1]), model)
            lang[~letters], score[~letters] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(score)], schema.names)

    return docs.mapInArrow(run, schema)
