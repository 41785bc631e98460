"""Language identification by a convolutional network over bytes.

The network embeds each byte, slides filters of several widths over a window of 256
bytes, takes the strongest response of each filter and maps these to languages by a
softmax. It is trained in numpy on a bounded sample of labelled texts. Long texts are
judged as a whole: every window is classified, and the answers are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops.llm.batches import in_parts
from flightops.llm.shingles import utf8_texts

WINDOW = 256
EMBEDDING = 8
WIDTHS = (2, 3, 4, 5)
FILTERS = 8
#: Labelled texts per language that the network learns from at most.
SAMPLE_PER_LANGUAGE = 600
#: Windows classified at once.
CHUNK = 256
UNDETERMINED = "und"

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_has_letter = regex.compile(r"\p{L}").search


@dataclass
class LanguageModel:
    """Weights of a trained network."""

    languages: list[str]
    embedding: np.ndarray
    kernels: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Response of every filter at every place of every window."""
        return _stretches(self.embedding[windows]) @ self.kernels

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        strongest = np.maximum(self.responses(windows).max(axis=1) + self.bias, 0)
        return _softmax(strongest @ self.dense + self.dense_bias)


def _stretches(embedded: np.ndarray) -> np.ndarray:
    """The embeddings under the widest filter at every place, filled up with zeros at the end."""
    n, width, size = embedded.shape
    longest = max(WIDTHS)
    padded = np.zeros((n, width + longest - 1, size), np.float32)
    padded[:, :width] = embedded
    return np.concatenate([padded[:, k : k + width] for k in range(longest)], axis=2)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def to_windows(text: np.ndarray) -> np.ndarray:
    """All bytes of a text in rows of 256, the last filled up with zeros; A-Z become a-z."""
    windows = np.zeros((max(1, -(-len(text) // WINDOW)), WINDOW), np.uint8)
    windows.reshape(-1)[: len(text)] = _FOLDED[text]
    return windows


def train(texts: list[bytes], labels: list[str], epochs: int = 12, batch: int = 64, seed: int = 5) -> LanguageModel:
    """Fit the network by Adam on the first 256 bytes of each text; equal input gives equal weights."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.array([languages.index(label) for label in labels])
    windows = np.stack([to_windows(np.frombuffer(text[:WINDOW], np.uint8))[0] for text in texts])
    total = FILTERS * len(WIDTHS)
    reach = np.repeat(np.repeat(WIDTHS, FILTERS)[None, :] > np.arange(max(WIDTHS))[:, None], EMBEDDING, axis=0)
    model = LanguageModel(
        languages,
        random.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        (random.normal(0, 0.2, (max(WIDTHS) * EMBEDDING, total)) * reach).astype(np.float32),
        np.zeros(total, np.float32),
        random.normal(0, 0.2, (total, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [model.embedding, model.kernels, model.bias, model.dense, model.dense_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for begin in range(0, len(order), batch):
            chosen = order[begin : begin + batch]
            seen, rows = windows[chosen].copy(), np.arange(len(chosen))
            # Some windows are cut short, so that short texts are learned too.
            lengths = np.where(random.random(len(chosen)) < 0.3, random.integers(16, WINDOW, len(chosen)), WINDOW)
            seen[np.arange(WINDOW)[None, :] >= lengths[:, None]] = 0
            stretches = _stretches(model.embedding[seen])
            responses = stretches @ model.kernels
            place = responses.argmax(axis=1)
            strongest = np.maximum(np.take_along_axis(responses, place[:, None], axis=1)[:, 0] + model.bias, 0)
            error = _softmax(strongest @ model.dense + model.dense_bias)
            error[rows, target[chosen]] -= 1
            error /= len(chosen)
            back = (error @ model.dense.T) * (strongest > 0)
            # Only the place of the strongest response takes part in the gradient.
            under = stretches[rows[:, None], place]
            kernel_step = np.einsum("bf,bfk->kf", back, under) * reach
            byte_step = np.zeros_like(model.embedding)
            spread = (back[:, :, None] * model.kernels.T[None]).reshape(len(chosen), total, max(WIDTHS), EMBEDDING)
            for k in range(max(WIDTHS)):
                inside = place + k < WINDOW
                bytes_there = seen[rows[:, None], np.minimum(place + k, WINDOW - 1)]
                np.add.at(byte_step, bytes_there[inside], spread[:, :, k][inside])
            steps = [byte_step, kernel_step, back.sum(axis=0), strongest.T @ error, error.sum(axis=0)]
            step += 1
            for weight, gradient, (mean, square) in zip(weights, steps, moments, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient * gradient - square)
                size = np.sqrt(square / (1 - 0.999**step)) + 1e-8
                weight -= (0.004 * mean / (1 - 0.9**step) / size).astype(np.float32)
    return model


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Train on at most ``per_language`` texts of each value of ``lang``.

    Reads ``doc_id``, ``text`` and ``lang``. The sample is drawn by a hash of the
    doc_id, so it is the same in every run, and takes one stretch of 256 characters from
    a hashed place of each text. Rows without text, letters or label are left out;
    without any other row there is no model.
    """
    named = labelled.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    # Drawing about four times as many as needed leaves a short list to choose from.
    shares = named.groupBy("lang").agg((F.lit(4.0 * per_language) / F.count(F.lit(1))).alias("share"))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(2)), 33) / F.lit(2.0**31)
    named = named.join(F.broadcast(shares), "lang").where(drawn < F.col("share"))
    places = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    place = (F.pmod(F.xxhash64("doc_id", F.lit(1)), places) + 1).cast("int")
    order = Window.partitionBy("lang").orderBy("draw", "piece")
    sample = (
        named.where(F.col("text").rlike(r"\p{L}"))
        .select(
            "lang",
            F.xxhash64("doc_id").alias("draw"),
            F.substring("text", place, F.lit(WINDOW)).alias("piece"),
        )
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= per_language)
        .orderBy("lang", "n")
        .collect()
    )
    return train([row.piece.encode() for row in sample], [row.lang for row in sample]) if sample else None


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The columns ``keep`` of every document, with ``lang_pred`` and ``score`` for its whole text.

    Reads ``text`` besides. ``score`` is the mean probability of the predicted
    language over all windows, weighted by their length. Texts that are null or have no
    letter get ``und`` and a score of 0, as does every text if there is no model.
    Repeated rows are each answered.
    """

    def classify(texts: list[np.ndarray]) -> tuple[list[str], list[float]]:
        counts = np.array([max(1, -(-len(text) // WINDOW)) for text in texts])
        windows = np.concatenate([to_windows(text) for text in texts])
        starts = np.cumsum(counts) - counts
        parts = [model.probabilities(windows[i : i + CHUNK]) for i in range(0, len(windows), CHUNK)]
        lengths = np.full(len(windows), WINDOW, np.float64)
        lengths[starts + counts - 1] = [len(t) - WINDOW * (n - 1) for t, n in zip(texts, counts, strict=True)]
        sums = np.add.reduceat(np.concatenate(parts) * lengths[:, None], starts)
        means = sums / np.add.reduceat(lengths, starts)[:, None]
        best = means.argmax(axis=1)
        return [model.languages[i] for i in best], np.minimum(means[np.arange(len(best)), best], 1).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            names, scores = [UNDETERMINED] * batch.num_rows, [0.0] * batch.num_rows
            column = batch.column("text")
            known = [i for i, text in enumerate(column) if model and _has_letter(text.as_py() or "")]
            if known:
                texts = list(utf8_texts(column))
                for i, name, score in zip(known, *classify([texts[i] for i in known]), strict=True):
                    names[i], scores[i] = name, score
            found = [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *found], schema.names)

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType([*(docs.schema[c] for c in keep), *added])
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)
