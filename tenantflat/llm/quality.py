"""Grade documents with an ordinal regression on hashed text.

Ratings are ordered grades, here 0 (abusive), 1 (poor) and 2 (good).  One
weight for each hashed feature gives a text a score, and ordered thresholds on that
score part the grades: P(grade >= k) = sigmoid(score - threshold k), the
cumulative-link model.  It yields the expected grade and the probability of
the top grades, by which documents are selected.

Features are the text's distinct words in lower case, the distinct shapes of
word ends (such as doubled marks), how varied its words are, and how many end in a mark.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenantflat.llm.samples import labelled_texts
from tenantflat.llm.words import ALPHANUMERIC_FOLDED, SPACED, U64, mix, slices, split_words

FEATURE_BITS = 18
GRADES = 3
STEPS = 250
RATE = 0.08
# Features of fewer rated documents say nothing about others.
LEAST_DOCUMENTS = 8
DECAY = 0.0005

_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[ord("a"):ord("z") + 1] = _SHAPE[128:] = ord("a")
_SHAPE[ord("A"):ord("Z") + 1] = ord("A")
_SHAPE[ord("0"):ord("9") + 1] = ord("0")


def features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct hashed features of each text; null counts as empty."""
    words, spaced = split_words(texts, ALPHANUMERIC_FOLDED), split_words(texts, SPACED)
    last = _SHAPE[spaced.data[spaced.ends - 1]]
    shapes = mix(last << U64(8) | _SHAPE[spaced.data[np.maximum(spaced.starts, spaced.ends - 2)]])
    low = U64((1 << FEATURE_BITS) - 1)
    marked = np.r_[0, np.cumsum(~np.isin(last, [ord(c) for c in "aA0"]))]
    out = []
    for a, b, c, d in zip(words.first[:-1], words.first[1:], spaced.first[:-1], spaced.first[1:]):
        own = np.unique(words.hashes[a:b])
        # Eighths of all words: how many are distinct, and how many end in a mark.
        variety = len(own) * 8 // max(1, b - a) if b - a > 20 else 9
        marks = 10 + (marked[d] - marked[c]) * 8 // max(1, d - c)
        out.append(np.unique(np.concatenate(
            [own, np.unique(shapes[c:d]), mix(np.array([variety, marks], U64))]) & low).astype(np.int32))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    @staticmethod
    def fit(rows: list[np.ndarray], grades: np.ndarray) -> GradeModel:
        """Maximum likelihood with weight decay, by Adam over all rows in each step."""
        flat, text = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(x) for x in rows])
        telling = np.bincount(flat, minlength=1 << FEATURE_BITS)[flat] >= LEAST_DOCUMENTS
        features, flat = np.unique(flat[telling], return_inverse=True)
        text, weights = text[telling], np.zeros(len(features))
        shares = np.array([(grades >= k).mean() for k in range(1, GRADES)]).clip(0.001, 0.999)
        thresholds = np.log(1 / shares - 1)
        reached = grades[:, None] >= np.arange(1, GRADES)
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, thresholds)]
        for step in range(1, STEPS + 1):
            score = np.bincount(text, weights[flat], len(rows))
            # Of the likelihood P(grade >= k) - P(grade >= k + 1), by the score and thresholds.
            above = _sigmoid(score[:, None] - thresholds)
            edges = np.column_stack([np.ones(len(rows)), above, np.zeros(len(rows))])
            own = np.arange(len(rows)), grades
            low, high = edges[own], edges[own[0], grades + 1]
            likely = np.maximum(low - high, 1e-9)
            by_score = (low * (1 - low) - high * (1 - high)) / likely
            slope = above * (1 - above) / likely[:, None]
            by_threshold = np.where(grades[:, None] == np.arange(1, GRADES), -slope, 0) + np.where(
                grades[:, None] == np.arange(GRADES - 1), slope, 0)
            gradients = (np.bincount(flat, by_score[text], len(features)) / len(rows) - DECAY * weights,
                         by_threshold.mean(axis=0))
            for values, gradient, moment in zip((weights, thresholds), gradients, moments):
                moment[0] = 0.9 * moment[0] + 0.1 * gradient
                moment[1] = 0.99 * moment[1] + 0.01 * gradient ** 2
                values += RATE * (moment[0] / (1 - 0.9 ** step)) / (
                    np.sqrt(moment[1] / (1 - 0.99 ** step)) + 1e-6)
            thresholds.sort()
        every = np.zeros(1 << FEATURE_BITS, np.float32)
        every[features] = weights
        return GradeModel(every, thresholds)

    def above(self, rows: list[np.ndarray]) -> np.ndarray:
        """P(grade >= k) for k = 1 .. GRADES - 1, one row for each text."""
        score = np.array([self.weights[x].sum(dtype=float) for x in rows])
        return _sigmoid(score[:, None] - self.thresholds)


def graded(labels: DataFrame) -> DataFrame:
    """Grades from labels (doc_id, quality 0 or 1, toxic 0 or 1); abuse outweighs quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when((F.col("toxic") == 0) & (F.col("quality") == 1), 2).alias("grade"))


def fit_grades(documents: DataFrame, grades: DataFrame) -> GradeModel | None:
    """Fit on a bounded sample of ``grades`` (doc_id, grade); None if no document has the top grade."""
    def hashed(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["grade"].cast(pa.int32()),
                 pa.array(features(batch["text"]), pa.list_(pa.int32()))], ["doc_id", "grade", "features"])

    rated = (labelled_texts(documents, grades).select("doc_id", "text", "grade")
             .mapInArrow(hashed, "doc_id long, grade int, features array<int>").toPandas()
             .sort_values("doc_id"))
    found = rated["grade"].to_numpy()
    return GradeModel.fit(rated["features"].tolist(), found) if (found == GRADES - 1).any() else None


def _grade(documents: DataFrame, grades: DataFrame):
    """A function from texts to P(grade >= k).

    Where no rated document is good, nothing tells good texts from others, and every text has the top grade.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_grades(documents, grades))

    def above(texts: pa.Array) -> np.ndarray:
        return model.value.above(features(texts)) if model.value else np.ones((len(texts), GRADES - 1))
    return above


def grade_documents(documents: DataFrame, grades: DataFrame, least: float = 0.5) -> DataFrame:
    """Per row of ``documents``: doc_id, expected_grade, top_probability and kept.

    A document is kept if it has the top grade with a probability of ``least``
    or more.  Null and empty texts are graded as texts without words.  If no rated document has
    the top grade, all are kept.
    """
    above = _grade(documents, grades)

    def grade(batches):
        for batch in slices(batches):
            chances = above(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(chances.sum(axis=1)), pa.array(chances[:, -1]),
                 pa.array(chances[:, -1] >= least)],
                ["doc_id", "expected_grade", "top_probability", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        grade, f"doc_id {kind}, expected_grade double, top_probability double, kept boolean")


def good_documents(documents: DataFrame, grades: DataFrame, least: float = 0.5,
                   rated: DataFrame | None = None) -> DataFrame:
    """The rows of ``documents`` that ``grade_documents`` keeps, with all their columns.

    The texts of graded documents come from ``rated``, if given.
    """
    above = _grade(documents if rated is None else rated, grades)

    def keep(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(above(batch["text"])[:, -1] >= least))
    return documents.mapInArrow(keep, documents.schema)
