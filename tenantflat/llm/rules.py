"""Quality rules on text statistics, and an isolation forest for what they miss.

Fixed rules reject texts that are very short or mostly repeat themselves.
All others are judged by an isolation forest: trees that split random
statistics at random values isolate unusual documents after few splits, so
a short path means an anomaly.  The forest learns what is usual from documents rated
good.  The path length below which a document is rejected is calibrated on rated
documents of both kinds: it may cost few good ones, and none for which no poor one goes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tenantflat.llm.samples import labelled_texts
from tenantflat.llm.words import SPACED, byte_class, byte_hashes, slices, split_words

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
TREES = 200
TREE_SAMPLE = 256
# Share of good documents that the calibrated threshold may reject.
GOOD_REJECTED = 0.005

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE = ["n_upper", "n_marks", "n_distinct"]
_WHOLE = byte_class(b"")


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """Which values occur twice or more."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    found = np.zeros(len(hashes), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts in ``COUNTS`` and ``MORE`` for each text; null counts as empty."""
    words = split_words(texts, SPACED)
    data, rows = words.data, words.rows

    def count(flags):
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[rows[1:]] - sums[rows[:-1]]

    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.union1d(rows[:-1], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(starts[1:], len(data)), np.append(breaks, len(data))[
        np.searchsorted(breaks, starts)])
    with_words = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_words], ends[with_words]
    lines = byte_hashes(data, _WHOLE.values, starts, ends)
    line_of = np.searchsorted(starts, rows)
    triples = words.runs(3)
    out = {"n_words": np.diff(words.first),
           "word_chars": count(((data & 0xC0) != 0x80) & SPACED.in_word[data]),
           "n_symbols": count(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
           "n_upper": count((data >= 65) & (data <= 90)),
           "n_marks": count(np.isin(data, np.frombuffer(b"!?.,;:", np.uint8)))}
    dup_lines, repeated, distinct = [], [], []
    for a, b, c, d in zip(words.first[:-1], words.first[1:], line_of[:-1], line_of[1:]):
        dup_lines.append(d - c - len(np.unique(lines[c:d])))
        covered = np.zeros(b - a, bool)
        if b - a >= 3:
            found = _repeats(triples[a:b - 2])
            for shift in range(3):
                covered[shift:b - a - 2 + shift] |= found
        repeated.append(covered.sum())
        distinct.append(len(np.unique(words.hashes[a:b])))
    return out | {"n_dup_lines": np.array(dup_lines), "n_repeat_words": np.array(repeated),
                  "n_distinct": np.array(distinct)}


def _fails_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Whether a text is too short or repeats itself too much."""
    return (counts["n_words"] < LEAST_WORDS) | (
        100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])


def _features(counts: dict[str, np.ndarray]) -> np.ndarray:
    n = np.maximum(1, counts["n_words"])
    chars = np.maximum(1, counts["word_chars"])
    return np.column_stack([
        counts["word_chars"] / n, counts["n_symbols"] / n, counts["n_upper"] / chars,
        counts["n_marks"] / n, (counts["n_distinct"] / n) ** 2 * np.log1p(n)])


def _expected_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random tree over n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


class IsolationForest(NamedTuple):
    """Trees as arrays; node i of a tree has the children 2 i + 1 and 2 i + 2."""

    columns: np.ndarray
    values: np.ndarray
    paths: np.ndarray  # length at a leaf, else -1
    least: float = 0.0

    @staticmethod
    def fit(rows: np.ndarray, seed: int = 0) -> IsolationForest:
        """Split random columns at random values until rows are alone or the depth is reached."""
        random = np.random.default_rng(seed)
        depth = int(np.log2(TREE_SAMPLE))
        shape = TREES, 2 ** (depth + 1) - 1
        columns, values, paths = np.zeros(shape, np.int64), np.zeros(shape), np.full(shape, -1.0)
        for tree in range(TREES):
            todo = [(0, 0, random.choice(len(rows), min(len(rows), TREE_SAMPLE), replace=False))]
            while todo:
                node, level, own = todo.pop()
                low, high = rows[own].min(axis=0), rows[own].max(axis=0)
                if level == depth or len(own) < 2 or (low == high).all():
                    paths[tree, node] = level + _expected_path(len(own))
                    continue
                column = random.choice(np.flatnonzero(low < high))
                # Beyond the rows' range lies nothing usual: a wider range isolates it sooner.
                margin = 2 * (high[column] - low[column])
                value = random.uniform(low[column] - margin, high[column] + margin)
                columns[tree, node], values[tree, node] = column, value
                right = rows[own, column] > value
                for child, part in ((2 * node + 1, own[~right]), (2 * node + 2, own[right])):
                    if len(part):
                        todo.append((child, level + 1, part))
                    else:
                        paths[tree, child] = level + 1
        return IsolationForest(columns, values, paths)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees."""
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        for columns, values, paths in zip(self.columns, self.values, self.paths):
            node = np.zeros(len(rows), np.int64)
            while (inner := paths[node] < 0).any():
                node = np.where(inner, 2 * node + 1 + (rows[at, columns[node]] > values[node]), node)
            total += paths[node]
        return total / len(self.paths)

    def calibrated(self, good: np.ndarray, poor: np.ndarray) -> IsolationForest:
        """Reject all up to the longest path of a poor row that costs ``GOOD_REJECTED`` of good rows at most.

        Without any poor rows, reject that share of good ones.
        """
        least = np.quantile(self.path_lengths(good), GOOD_REJECTED)
        if len(poor):
            lengths = self.path_lengths(poor)
            found = lengths[lengths < least]
            least = np.nextafter(found.max(), np.inf) if len(found) else 0.0
        return self._replace(least=float(least))


def fit_forest(documents: DataFrame, labels: DataFrame) -> IsolationForest | None:
    """Fit and calibrate on a bounded sample of ``labels`` (doc_id, quality 0 or 1).

    Only documents that pass the fixed rules count.  Without good ones among them there is no
    forest, and the fixed rules decide alone.
    """
    sample = labelled_texts(documents, labels.select("doc_id", "quality"))

    def counted(batches):
        for batch in slices(batches):
            counts = text_counts(batch["text"])
            passed = pa.array(~_fails_rules(counts))  # the forest judges no others
            features = pa.array(list(_features(counts)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["quality"].cast(pa.int32()).filter(passed), features.filter(passed)],
                                             ["quality", "features"])

    rated = sample.select("text", "quality").mapInArrow(
        counted, "quality int, features array<double>").toPandas()
    good = rated["quality"].to_numpy() == 1
    if not good.any():
        return None
    rows = np.array(rated["features"].tolist())
    order = np.lexsort(rows.T)  # the same forest whatever order the rows came in
    rows, good = rows[order], good[order]
    # Every second good document fits the trees; the others calibrate the threshold.
    fitted = good & (np.cumsum(good) % 2 == 1)
    others = good & ~fitted
    return IsolationForest.fit(rows[fitted]).calibrated(rows[others if others.any() else good], rows[~good])


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, the counts, base_failed, path_length and kept.

    Null and empty texts have counts of 0 and fail the fixed rules.  Equal rows
    get equal results.  Other columns are not read.
    """
    forest = documents.sparkSession.sparkContext.broadcast(fit_forest(documents, labels))

    def judged(batches):
        for batch in slices(batches):
            counts = text_counts(batch["text"])
            failed = _fails_rules(counts)
            lengths = (forest.value.path_lengths(_features(counts)) if forest.value
                       else np.full(len(batch), np.inf))
            kept = ~failed & (lengths >= (forest.value.least if forest.value else 0))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"]} | {k: pa.array(counts[k], pa.int64()) for k in COUNTS}
                | {"base_failed": pa.array(failed), "path_length": pa.array(lengths), "kept": pa.array(kept)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        judged, f"doc_id {kind}, {', '.join(f'{k} long' for k in COUNTS)}, "
                "base_failed boolean, path_length double, kept boolean")
