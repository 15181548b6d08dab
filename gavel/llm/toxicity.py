"""Toxicity by compression distance.

zstandard dictionaries are trained on ordinary and on toxic texts. A short
window of a document that compresses better once the dictionary of toxic text
is at hand reads like toxic text. A calibrated model turns a document's window
savings into a score.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.logistic import Logistic
from gavel.llm.storage import Shared

WINDOW_BYTES = 48
STEP_BYTES = 24
MOST_SAVED = 9
#: Labelled rows read for training, of each class at most.
TOXIC_ROWS = 1_500
ORDINARY_ROWS = 4_500
#: Sizes of the two kinds of dictionary, and the length of the pieces that they are trained from.
ORDINARY_BYTES = 100_000
TOXIC_BYTES = 2_048
PIECE_BYTES = 10
#: Toxic texts are dealt into so many parts; each part calibrates a dictionary trained on the others.
PARTS = 5
#: Starts every window and ends every dictionary, so a window is never stored uncompressed.
_ANCHOR = b"@#$%^&*()!~`<>?/|}{[]=+_"


def plain_bytes(text: str | None) -> bytes:
    """The text in lower case, with single spaces between words and at both ends."""
    return b" ".join([b"", *(text or "").lower().encode().split(), b""])


def windows(data: bytes, step: int | None = None) -> list[bytes]:
    step = step or STEP_BYTES
    return [data[at:at + WINDOW_BYTES] for at in range(0, max(1, len(data) - WINDOW_BYTES + step), step)]


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """What zstandard finds most worth keeping of many windows; with very few, the windows themselves."""
    try:
        return zstandard.train_dictionary(size, samples, k=PIECE_BYTES, d=8).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


class Dictionary:
    """Compresses windows with the help of a dictionary; it is loaded anew in each process."""

    def __init__(self, content: bytes) -> None:
        self.content = content + _ANCHOR
        self.compressor = None

    def __getstate__(self) -> dict:
        return {"content": self.content, "compressor": None}

    def sizes(self, parts: list[bytes]) -> np.ndarray:
        if self.compressor is None:
            settings = zstandard.ZstdCompressionParameters.from_level(
                6, source_size=2 * WINDOW_BYTES + len(_ANCHOR), dict_size=len(self.content),
                write_content_size=0, write_checksum=0, write_dict_id=0, min_match=4)
            loaded = zstandard.ZstdCompressionDict(self.content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.compressor = zstandard.ZstdCompressor(dict_data=loaded, compression_params=settings)
        compress = self.compressor.compress
        return np.fromiter((len(compress(_ANCHOR + part)) for part in parts), np.int64, len(parts))


def toxic_dictionary(texts: list[bytes], usual: Dictionary, ordinary: bytes) -> Dictionary:
    """Train on toxic texts, and put what was learnt before the ordinary dictionary.

    Toxic texts are mostly ordinary words. So the first dictionary is trained
    on the fifth of their windows that ordinary text compresses worst, and the
    second on the windows that the first one saves most on.
    """
    parts = [w for text in texts for w in windows(text)]
    before = usual.sizes(parts)
    worth = before / np.array([len(w) for w in parts])
    for least, share in ((0, 0.8), (2, 0.9)):
        cut = max(least, np.quantile(worth, share))
        chosen = [w for w, x in zip(parts, worth, strict=True) if x >= cut]
        if not chosen:
            break
        found = Dictionary(train_dictionary(chosen, TOXIC_BYTES) + ordinary)
        worth = before - found.sizes(parts)
    return found


def savings(usual: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How many windows save at least 1, 2, ... bytes with the toxic dictionary, overall and per window."""
    reached = ((usual - toxic)[:, None] >= np.arange(1, MOST_SAVED + 1)).sum(0)
    return np.concatenate([np.log1p(reached), np.sqrt(reached / len(usual)), [np.log(len(usual))]])


class ToxicityModel:
    """Dictionaries and thresholds learnt from labelled texts; ``prior`` is the share of toxic rows expected.

    Savings are calibrated on texts that the dictionary at hand wasn't trained
    on. The dictionary that scores is then trained on all toxic texts.
    """

    def __init__(self, toxic: list[str | None], ordinary: list[str | None], prior: float) -> None:
        # Copies would teach a dictionary their words, and then calibrate it.
        toxic, ordinary = (sorted({plain_bytes(t) for t in texts}) for texts in (toxic, ordinary))
        for texts in (toxic, ordinary):
            random.Random(1).shuffle(texts)
        taught = len(ordinary) * 2 // 3
        samples = [w for text in ordinary[:taught] for w in windows(text, WINDOW_BYTES)]
        random.Random(2).shuffle(samples)
        content = train_dictionary(samples[:150_000], ORDINARY_BYTES) if samples else b" "
        self.usual = Dictionary(bytes(TOXIC_BYTES) + content)
        self.learnt = self.calibration = None
        clean = ordinary[taught:]
        if len(toxic) < PARTS or len(clean) < PARTS:
            return
        rows, labels = [], []
        for part in range(PARTS):
            learnt = toxic_dictionary([t for i, t in enumerate(toxic) if i % PARTS != part], self.usual, content)
            for label, unseen in ((1, toxic[part::PARTS]), (0, clean[part::PARTS])):
                rows += [self._features(learnt, text) for text in unseen]
                labels += [label] * len(unseen)
        weights = np.where(np.array(labels) == 1, prior / len(toxic), (1 - prior) / len(clean)) * len(labels)
        self.calibration = Logistic(np.array(rows), np.array(labels), weights)
        self.learnt = toxic_dictionary(toxic, self.usual, content)

    def _features(self, learnt: Dictionary, text: bytes) -> np.ndarray:
        parts = windows(text)
        return savings(self.usual.sizes(parts), learnt.sizes(parts))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """How likely each text is toxic; 0 where a class had too few rows to learn from."""
        if self.calibration is None or not texts:
            return np.zeros(len(texts))
        return self.calibration.scores(np.array([self._features(self.learnt, plain_bytes(text)) for text in texts]))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from at most TOXIC_ROWS toxic and ORDINARY_ROWS ordinary labelled documents.

    The sample is taken by a hash of the id, so it is random and repeatable.
    Rows with a NULL label are ignored.
    """
    known = labels.filter("toxic is not null").select("doc_id", "toxic")
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    pick = F.xxhash64("doc_id", F.lit(1))
    sample = known.filter("toxic = 1").orderBy(pick).limit(TOXIC_ROWS) \
        .unionAll(known.filter("toxic = 0").orderBy(pick).limit(ORDINARY_ROWS))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id").collect()
    return ToxicityModel([r.text for r in rows if r.toxic == 1], [r.text for r in rows if r.toxic == 0],
                         counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score whole texts: doc_id, score from 0 to 1, and predicted (1 from 0.5 on).

    Only the text is an input. NULL and empty texts get the score of a text
    without any toxic window. Other columns are ignored; an empty table gives
    no rows.
    """
    shared = Shared(docs.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(1).to_pylist()) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(score, "doc_id long, score double, predicted int")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
