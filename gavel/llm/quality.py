"""Document quality by co-training.

Two classifiers see different sides of a document: one the make-up of its
text, the other its metadata (language, source, stated length). Over several
rounds each labels the unlabelled documents it is surest of for the other.
Both views are then calibrated and combined to score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.llm.hashing import WordHasher, text_blocks
from gavel.llm.logistic import Logistic
from gavel.llm.storage import Shared, stored

#: Labelled rows read for training, at most.
LABELLED_ROWS = 8_000
ROUNDS = 5
#: Pseudo-labels that each view gives the other per round, out of all documents that it is surer of than SURE.
TAUGHT_ROWS = 1_000
_SURE = 0.9
_NAME_CELLS = 16

#: Byte classes: digits, capitals, small letters, usual punctuation, other ASCII symbols, white space, the rest.
_CLASSES = np.full(256, 6, np.uint8)
_CLASSES[33:127] = 4
_CLASSES[[9, 10, 11, 12, 13, 32]] = 5
_CLASSES[48:58] = 0
_CLASSES[65:91] = 1
_CLASSES[97:123] = 2
_CLASSES[list(b".,;:'\"()-?!")] = 3


def text_features(texts: pa.Array) -> np.ndarray:
    """Per text: shares of byte classes, word length, and how varied its words, word pairs and lines are."""
    hasher, rows = WordHasher(), []
    for _, data, offsets in text_blocks(texts):
        words, word_offsets, starts, _ = hasher.words(data, offsets)
        classes = _CLASSES[data]
        first_class = classes[starts] if len(starts) else starts
        pairs = words[:-1] * np.uint64(3) + words[1:] if len(words) else words
        for i in range(len(offsets) - 1):
            a, b = offsets[i], offsets[i + 1]
            p, q = word_offsets[i], word_offsets[i + 1]
            size, n = max(1, b - a), max(1, q - p)
            _, repeats = np.unique(words[p:q], return_counts=True)
            shares = np.bincount(classes[a:b], minlength=7) / size
            rows.append([*np.sqrt(shares), np.log1p(size / n), len(repeats) / n,
                         (repeats.max() if len(repeats) else 0) / n,
                         len(np.unique(pairs[p:max(p, q - 1)])) / n,
                         np.count_nonzero(data[a:b] == 10) / n,
                         np.count_nonzero(first_class[p:q] == 1) / n, np.log1p(n), n < 5])
    return np.array(rows, float).reshape(-1, 15)


def metadata_features(langs: list, sources: list, lengths: list) -> np.ndarray:
    """Language and source as hashed cells, and the stated length in powers of two; NULL is a value of its own."""
    x = np.zeros((len(langs), 2 * _NAME_CELLS + 3))
    for i, (lang, source, length) in enumerate(zip(langs, sources, lengths, strict=True)):
        x[i, zlib.crc32(str(lang).encode()) % _NAME_CELLS] = 1
        x[i, _NAME_CELLS + zlib.crc32(str(source).encode()) % _NAME_CELLS] = 1
        size = np.log2(1 + max(0, length or 0))
        x[i, -3:] = size, size ** 2 / 10, length is None
    return x


def _views(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Both sides of each document, from its text or from the features computed before."""
    known = "features" in batch.schema.names
    text = np.frombuffer(b"".join(batch["features"].to_pylist())).reshape(-1, 15) if known else text_features(batch["text"])
    return text, metadata_features(*(batch[c].to_pylist() for c in ("lang", "source", "n_chars")))


class QualityModel:
    """Two views that teach each other, and the calibrated combination of their scores.

    A quarter of the labelled rows is held back from both views and calibrates
    the combination.
    """

    def __init__(self, views: tuple[np.ndarray, np.ndarray], labels: np.ndarray) -> None:
        held_back = np.arange(len(labels)) % 4 == 3
        self._seen = [v[~held_back] for v in views], labels[~held_back]
        self._held_back = [v[held_back] for v in views], labels[held_back]
        self._taught: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
        self.models = [Logistic(v, self._seen[1]) for v in self._seen[0]]
        self._combine()

    def __getstate__(self) -> dict:
        return {"models": self.models, "combined": self.combined}

    def _combine(self) -> None:
        self.combined = Logistic(self._logits(self._held_back[0]), self._held_back[1])

    def learn(self, told: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Fit each view anew with the pseudo-labels that the other has given it in all rounds."""
        views, labels = self._seen
        for view in (0, 1):
            self._taught[view].append(told[view])
            rows, given = (np.concatenate(x) for x in zip(*self._taught[view], strict=True))
            self.models[view] = Logistic(np.concatenate([views[view], rows]), np.concatenate([labels, given]),
                                         np.repeat([1.0, 0.3], [len(labels), len(rows)]))
        self._combine()

    def _logits(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return np.column_stack([np.clip(m.logits(v), -15, 15) for m, v in zip(self.models, views, strict=True)])

    def scores(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return self.combined.scores(self._logits(views))


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"),
                       F.col("source").cast("string"), F.col("n_chars").cast("long"))


def document_features(docs: DataFrame) -> DataFrame:
    """Every document's metadata and the features of its text, without the text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for r in text_features(batch["text"])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "lang", "source", "n_chars")), pa.array(rows, pa.binary())],
                                             ["doc_id", "lang", "source", "n_chars", "features"])
    return _inputs(docs).mapInArrow(compute, "doc_id long, lang string, source string, n_chars long, features binary")


def surest_documents(features: DataFrame, model: QualityModel, turn: int) -> DataFrame:
    """What each view (``teacher``) tells the other this turn: TAUGHT_ROWS documents with the label it is sure of.

    All documents are scored. Those chosen are spread over languages, sources
    and labels: the first of every such group come before any second.
    """
    shared = Shared(features.sparkSession, model)
    names = ["doc_id", "lang", "source", "n_chars", "features"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for teacher, (view, x) in enumerate(zip(shared.value.models, _views(batch), strict=True)):
                scores = view.scores(x)
                sure = np.maximum(scores, 1 - scores) > _SURE
                yield pa.RecordBatch.from_arrays(
                    [*(c.filter(pa.array(sure)) for c in batch.columns), pa.array(np.full(sure.sum(), teacher, np.int32)),
                     pa.array((scores[sure] > 0.5).astype(float))], [*names, "teacher", "label"])
    sure = features.select(*names).mapInArrow(
        judge, "doc_id long, lang string, source string, n_chars long, features binary, teacher int, label double")
    pick = F.xxhash64("doc_id", F.lit(turn))
    place = F.row_number().over(Window.partitionBy("teacher", "lang", "source", "label").orderBy(pick))
    spread = sure.withColumn("place", place).filter(F.col("place") <= TAUGHT_ROWS)
    first = [spread.filter(F.col("teacher") == t).orderBy("place", pick).limit(TAUGHT_ROWS) for t in (0, 1)]
    return first[0].unionAll(first[1])


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from at most LABELLED_ROWS labelled documents, picked by a hash of the id, and from all others.

    The features of all documents are computed once. In each round both views
    score every unlabelled document and pass on some that they are sure of.
    """
    features = stored(document_features(docs), "quality-features")
    known = labels.filter("quality is not null").select("doc_id", "quality")
    sample = known.orderBy(F.xxhash64("doc_id", F.lit(2))).limit(LABELLED_ROWS)
    labelled = features.join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id", F.lit(3))).toArrow()
    model = QualityModel(_views(labelled), labelled["quality"].to_numpy().astype(float))
    others = stored(features.join(known, "doc_id", "left_anti"), "unlabelled-features")
    for turn in range(ROUNDS if labelled.num_rows else 0):
        told = surest_documents(others, model, turn).toArrow()
        teacher, given, views = told["teacher"].to_numpy(), told["label"].to_numpy(), _views(told)
        if not len(given):
            break
        model.learn([(views[view][teacher != view], given[teacher != view]) for view in (0, 1)])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every document: doc_id, quality_score from 0 to 1, and good (1 from 0.5 on).

    NULL texts count as empty, NULL metadata as values of their own. Rows that
    repeat a document repeat its score. Other columns are ignored; an empty
    table gives no rows.
    """
    shared = Shared(docs.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(_views(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "quality_score", "good"])
    return _inputs(docs).mapInArrow(score, "doc_id long, quality_score double, good int")


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows of ``docs``, with all their columns, whose quality score is 0.5 or more."""
    shared = Shared(docs.sparkSession, model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(_views(batch)) >= 0.5))
    return docs.mapInArrow(keep, docs.schema)
