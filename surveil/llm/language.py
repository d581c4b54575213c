"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its subwords: runs of three and four
bytes that lie within a word or touch its edges, hashed to buckets.  A linear
softmax over that mean gives the language.  Both are trained by stochastic
gradient descent on a bounded sample of labelled texts.  A temperature, fitted
on texts left out of training, makes scores match how often they are right,
and the rejection limit is set where it turns away few right answers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveil.llm.staging import map_batches, texts, type_of
from surveil.llm.words import WINDOW, text_runs
from surveil.session import ship_package

UNDETERMINED = "und"
BUCKETS = 1 << 15
LENGTHS = (3, 4)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
#: Letters in lower case; everything else is one space.
_FOLD = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)
_FOLD[65:91] += 32


@dataclass
class LanguageModel:
    """Per bucket, its embedding times the softmax weights; and the rest."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float


def subwords(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket of the subword that starts at each byte; ``BUCKETS`` where the
    run would join two words or pass the end."""
    out = np.full(len(data), BUCKETS, dtype=np.int32)
    n = len(data) - length + 1
    if n > 0:
        folded = _FOLD[data]
        h = np.full(n, length, dtype=np.uint32)
        broken = np.zeros(n, dtype=bool)
        for j in range(length):
            part = folded[j: j + n]
            h = h * np.uint32(0x01000193) + part
            if 0 < j < length - 1:
                broken |= part == 32
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        out[:n] = np.where(broken, BUCKETS, (h >> np.uint32(17)).astype(np.int32))
    return out


def _windows(data: np.ndarray):
    """Pieces of a run of texts and how many bytes of each are new."""
    over = max(LENGTHS) - 1
    for at in range(0, len(data), WINDOW):
        yield at, data[at: at + WINDOW + over], min(WINDOW, len(data) - at)


def _scores(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Class scores of every text of a run."""
    n, classes = len(offsets) - 1, len(model.languages)
    table = np.vstack([model.weights, np.zeros((1, classes))]).astype(np.float32)
    total, count = np.zeros((n, classes)), np.zeros(n)
    filled = np.flatnonzero(np.diff(offsets))
    for at, piece, new in _windows(data):
        for length in LENGTHS:
            bucket = subwords(piece, length)[:new]
            for k in range(1, length):  # these runs would pass the end of their text
                last = offsets[1:] - k - at
                bucket[last[(last >= 0) & (last < new)]] = BUCKETS
            here = filled[(offsets[filled] < at + new) & (offsets[filled + 1] > at)]
            starts = np.maximum(offsets[here] - at, 0)
            for c in range(classes):
                total[here, c] += np.add.reduceat(table[:, c][bucket], starts, dtype=np.float64)
            count[here] += np.add.reduceat(bucket != BUCKETS, starts, dtype=np.int64)
    return (total / np.maximum(count, 1)[:, None] + model.bias) / model.temperature


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


def _bags(sample: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """(label, buckets, shares) of each sampled text and of a short piece of
    it, so that the model also learns to judge a few words."""
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        labels, buckets, shares = [], [], []
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist(), strict=True):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            middle = len(data) // 2
            for part in (data, data[middle: middle + 20 + len(data) % 60]):
                found = np.zeros(BUCKETS + 1, dtype=np.int64)
                for _, piece, new in _windows(part):
                    for length in LENGTHS:
                        found += np.bincount(subwords(piece, length)[:new], minlength=BUCKETS + 1)
                some = np.flatnonzero(found[:BUCKETS])
                if len(some):
                    labels.append(label)
                    buckets.append(some.astype(np.int32))
                    shares.append((found[some] / found[some].sum()).astype(np.float32))
        return pa.RecordBatch.from_arrays([pa.array(labels, pa.string()), pa.array(buckets, pa.list_(pa.int32())),
                                           pa.array(shares, pa.list_(pa.float32()))], ["label", "buckets", "shares"])

    table = map_batches(sample, each, "label string, buckets array<int>, shares array<float>").toArrow()
    return [(label, b.values.to_numpy(), s.values.to_numpy())
            for label, b, s in zip(table["label"].to_pylist(), table["buckets"], table["shares"], strict=True)]


def train_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", per_language: int = 600,
                         width: int = 16, epochs: int = 8, rate: float = 4.0, lost: float = 0.001,
                         seed: int = 7) -> LanguageModel:
    """Fit the model on about ``per_language`` texts of each language.

    The sample is chosen by a hash of the text, holds every text once and is
    the only part of ``labelled`` that reaches the driver.  Rows without label or text are
    passed over.  ``lost`` is the share of right answers that the rejection
    limit may turn away; an answer likelier than not is never turned away.  Without any labelled text the model knows no
    language and finds every text undetermined.
    """
    rows = texts(labelled, text_col).select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label"))
    rows = rows.where("text is not null and label is not null and text != ''")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("label") == label, per_language / n).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    bags = _bags(sample.dropDuplicates(["text", "label"]))
    rng = np.random.default_rng(seed)
    bags.sort(key=lambda x: (x[0], len(x[1]), x[1].tobytes(), x[2].tobytes()))
    order = rng.permutation(len(bags))
    held, used = order[: len(order) // 5], order[len(order) // 5:]
    embedding = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    weights, bias = np.zeros((width, len(languages)), dtype=np.float32), np.zeros(len(languages), dtype=np.float32)
    number = {label: i for i, label in enumerate(languages)}
    steps, done = max(1, epochs * len(used)), 0
    for _ in range(epochs):
        for i in rng.permutation(used):
            label, buckets, shares = bags[i]
            mean = shares @ embedding[buckets]
            wrong = _softmax(mean @ weights + bias)
            wrong[number[label]] -= 1
            step = np.float32(rate * (1 - done / steps))
            back = weights @ wrong
            weights -= step * 0.1 * np.outer(mean, wrong)
            bias -= step * np.float32(0.01) * wrong
            embedding[buckets] -= step * np.outer(shares, back)
            done += 1
    table = embedding @ weights
    if not len(held):
        return LanguageModel(languages, table, bias, 1.0, 0.0)
    scores = np.array([bags[i][2] @ table[bags[i][1]] + bias for i in held])
    right = np.array([number[bags[i][0]] for i in held])
    every = np.arange(len(held))
    temperature = min(np.geomspace(0.5, 20, 40), key=lambda t: -np.log(_softmax(scores / t)[every, right] + 1e-12).mean())
    best = _softmax(scores / temperature)
    sure = best.max(axis=1)[best.argmax(axis=1) == right]
    limit = min(0.5, float(np.quantile(sure, lost))) if len(sure) else 0.0
    return LanguageModel(languages, table, bias, float(temperature), limit)


def _predicted(model: LanguageModel, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of the language of each text (-1 if undetermined) and its score."""
    best, score = np.full(len(text), -1), np.zeros(len(text))
    for first, data, offsets in text_runs(text):
        sizes = np.diff(offsets)
        some = np.flatnonzero(sizes)
        if not len(some) or not model.languages:
            continue
        letters = np.zeros(len(sizes), dtype=bool)
        letters[some] = np.logical_or.reduceat(_LETTER[data] & (data < 128), offsets[some])
        for i in np.flatnonzero(~letters):
            letters[i] = _has_letter(text[first + int(i)].as_py())
        chance = _softmax(_scores(model, data, offsets))
        here = np.flatnonzero(letters)
        best[first + here], score[first + here] = chance[here].argmax(axis=1), chance[here].max(axis=1)
    return best, score


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: id, ``lang_pred``, ``score`` (the
    calibrated probability, 0 to 1) and ``accepted``.

    A text that is null or has no letters is ``und`` with score 0 and is not
    accepted.  Others get the likeliest learned language, and are accepted if
    the score reaches the model's rejection limit.
    """
    names = pa.array([*model.languages, UNDETERMINED])

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        best, score = _predicted(model, batch.column("text"))
        return pa.RecordBatch.from_arrays([
            batch.column("id"), names.take(pa.array(np.where(best < 0, len(names) - 1, best))), pa.array(score),
            pa.array((best >= 0) & (score >= model.least_score))], ["id", "lang_pred", "score", "accepted"])

    rows = texts(docs, text_col).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = map_batches(rows, each, f"id {type_of(docs, id_col)}, lang_pred string, score double, accepted boolean")
    return found.withColumnRenamed("id", id_col)


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents, unchanged, whose language the model accepts."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("boolean")
    def accepted(column: pa.Array) -> pa.Array:
        best, score = _predicted(model, column)
        return pa.array((best >= 0) & (score >= model.least_score))

    return docs.where(accepted(F.col(text_col).cast("string")))
