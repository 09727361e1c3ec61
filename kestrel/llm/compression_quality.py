"""Text quality from how well two zstandard dictionaries compress a text.

One dictionary is built from texts labelled good, one from texts labelled bad.  Text that
resembles the bad samples shrinks further with their dictionary.  Texts are compressed in
short chunks, since a long text soon is its own best dictionary.  The difference of the two
compressed sizes, divided by their sum, becomes a probability by logistic calibration on
labelled texts that neither dictionary has seen.  The calibration also knows how far the text
shrank at all: the same difference weighs more where little is left, as in text that repeats itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.batches import slices, texts_of
from kestrel.llm.columns import piece_of

CHUNK = 1024
DICTIONARY_BYTES = 112 << 10


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """The compressors of one task."""

    def __init__(self, model: QualityModel):
        self.model = model
        self.sides = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_content_size=False,
                                               write_checksum=False, write_dict_id=False) for d in (model.good, model.bad)]

    def measures(self, text: str) -> tuple[float, float]:
        """Normalised difference of the compressed sizes, above 0 if the good dictionary does better, and their mean share of the text's size."""
        data = text.encode("utf-8", "surrogatepass")
        if not data:
            return 0.0, 1.0
        good, bad = (sum(len(side.compress(data[i : i + CHUNK])) for i in range(0, len(data), CHUNK)) for side in self.sides)
        return (bad - good) / (bad + good), (bad + good) / 2 / len(data)

    def score(self, text: str) -> float:
        logit = float(_design(np.array([self.measures(text)]))[0] @ np.array(self.model.weights))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


def _design(measures: np.ndarray) -> np.ndarray:
    """What the calibration weighs: the difference, the shrinkage with its square, their product, and 1."""
    difference, share = 20 * measures[:, 0], np.log(np.minimum(measures[:, 1], 1.5)) + 1
    return np.stack([difference, share, share**2, difference * share, np.ones(len(share))], axis=1)


def _dictionary(texts: list[str]) -> bytes:
    """Pieces from all over the texts, as much from each, up to the dictionary's size."""
    share = max(64, DICTIONARY_BYTES // max(1, len(texts)))
    pieces = []
    for k, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass")
        start = (k * 7919) % max(1, len(data) - share + 1)
        pieces.append(data[start : start + share])
    return b"\n".join(pieces)[:DICTIONARY_BYTES]


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 3000) -> QualityModel:
    """Build both dictionaries and the calibration from labelled documents (``label`` is 1 for good, 0 for bad).

    At most ``sample`` documents of each label are used, those with the smallest id hashes, a
    third of them for the dictionaries, and 65,536 characters of each.  They are chosen among the labels, so the texts of other
    documents are never moved.  Weights restore the share of good texts among all labels.  Null
    or empty texts and null labels are left out; without both labels every text gets the share
    of good ones.
    """
    rows = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    few = [rows.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for v in (0, 1)]
    chosen = F.broadcast(few[0].unionByName(few[1]))  # at most twice the sample
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text <> ''").join(chosen, on="doc_id")
    texts: dict[int, list[str]] = {0: [], 1: []}
    for r in sorted(found.limit(2 * sample).select("doc_id", piece_of("text").alias("text"), "label").collect()):
        texts[r["label"]].append(r["text"])
    if not texts[0] or not texts[1]:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0, 0.0, 30.0 if texts[1] else -30.0 if texts[0] else 0.0))
    bad, good = ([t for k, t in enumerate(texts[v]) if k % 3 == 0 or len(texts[v]) < 3] for v in (0, 1))
    scorer = Scorer(QualityModel(_dictionary(good), _dictionary(bad), ()))
    rest = [(*scorer.measures(t), v) for v in (0, 1) for k, t in enumerate(texts[v]) if k % 3 or len(texts[v]) < 3]
    rest = np.array(rest)
    y = rest[:, 2]
    weight = np.where(y == 1, counts[1] / y.sum(), counts[0] / (1 - y).sum())
    return QualityModel(scorer.model.good, scorer.model.bad, _logistic(_design(rest), y, weight / weight.sum()))


def _logistic(design: np.ndarray, y: np.ndarray, weight: np.ndarray, pull: float = 1e-4) -> tuple[float, ...]:
    """Weighted logistic regression by damped Newton steps; ``pull`` draws the weights to 0."""
    w = np.zeros(design.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - pull * w
        step = np.linalg.solve(design.T @ (design * (weight * p * (1 - p))[:, None]) + pull * np.eye(len(w)), gradient)
        w += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w.tolist())


def with_score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add ``name``, the calibrated chance that a whole text is good; a null text counts as empty.

    The model is of fixed size and travels with the task; all columns pass through.
    """
    rest = [c for c in docs.columns if c != name]
    schema = docs.select(*rest).withColumn(name, F.lit(0.0)).schema

    def scored(batches):
        scorer = model.scorer()
        for batch in batches:
            for part in slices(batch):
                scores = pa.array([scorer.score(t.as_py()) for t in texts_of(part["text"])], pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*rest, name])

    return docs.select(*rest).mapInArrow(scored, schema)
