"""Score texts for toxicity after their disguised words are restored.

The model looks at which words and word beginnings a restored text has at all, however long
it is: one insult is enough. Beginnings stand for word families, whose endings vary. It is a
logistic regression on the terms that tell toxic texts from others best, trained on a
bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.llm.batches import in_parts
from flightops.llm.deobfuscation import Restorer
from flightops.operators.materialize import Scratch

#: Labelled texts of either kind that the model learns from, on average.
SAMPLE_PER_LABEL = 2500
#: Terms that the model weighs, and how many sampled texts must have one.
TERMS, LEAST_TEXTS = 2000, 3
#: By how many standard deviations toxic texts must have a term more often than clean ones.
LEAST_APART = 1.0
#: Lengths of the beginnings of words that count as terms.
BEGINNINGS = (3, 4, 5, 6)
#: Words that a task remembers.
REMEMBERED = 200_000
#: Texts with at least this score are toxic.
THRESHOLD = 0.3
_EDGES = ".,;:!?\"'()[]{}<>*-_"


def terms_of_word(word: str) -> list[str]:
    """A word in lower case with a mark behind it, and its beginnings."""
    word = word.strip(_EDGES).lower()
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)] if word else []


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by term, and what texts without any of these terms start from."""

    weights: dict[str, float]
    intercept: float

    def score(self, terms: set[str]) -> float:
        total = self.intercept + sum(self.weights[term] for term in sorted(terms))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


class TermFinder(dict):
    """The terms of each text that ``wanted`` holds, or all; remembers those of each word."""

    def __init__(self, restorer: Restorer, wanted: dict | None = None):
        self._restorer, self._wanted = restorer, wanted

    def __missing__(self, word: str) -> tuple[str, ...]:
        terms = terms_of_word(word)
        found = tuple(terms if self._wanted is None else filter(self._wanted.__contains__, terms))
        if len(word) < 100:
            self[word] = found
        return found

    def terms(self, text: str) -> set[str]:
        if len(self) > REMEMBERED:
            self.clear()
        return set().union(*map(self.__getitem__, set(self._restorer.restore(text).split())))


def fit(toxic: np.ndarray, present: np.ndarray, weight: np.ndarray, penalty: float = 1e-3, steps: int = 500) -> np.ndarray:
    """Logistic regression by gradient descent with momentum; the intercept comes last.

    No other weight is negative: a term can make a text more toxic, never less.
    """
    table = np.hstack((present, np.ones((len(present), 1)))).astype(np.float64)
    shrink = np.append(np.full(present.shape[1], penalty), 0)
    weights, speed = np.zeros(table.shape[1]), np.zeros(table.shape[1])
    # The largest step that cannot overshoot, by the largest curvature of the loss.
    curvature = np.linalg.norm(table * np.sqrt(weight)[:, None], 2) ** 2 / 4 + penalty
    for _ in range(steps):
        error = weight * (1 / (1 + np.exp(-np.clip(table @ weights, -500, 500))) - toxic)
        speed = 0.95 * speed - (table.T @ error + shrink * weights) / curvature
        weights += speed
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, letters: np.ndarray, sample: int = SAMPLE_PER_LABEL
) -> ToxicityModel:
    """Learn what marks the texts that ``labels`` calls toxic.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1),
    ``letters`` comes from ``count_letters``. About ``sample`` labelled texts of either
    kind are drawn by the hash of the doc_id. Labels and texts that are null or have no
    counterpart are left out. Without any label all texts score 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(3)), 33) / F.lit(2.0**31)
    share = F.lit(0.0)
    for toxic, count in counts.items():
        share = F.when(F.col("toxic") == toxic, sample / count).otherwise(share)
    drawn = known.where(draw < share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(Restorer(letters))
        for batch in in_parts(batches, 64):
            found = [sorted(finder.terms(text.as_py())) for text in batch.column("text")]
            yield batch.select(["toxic"]).append_column("terms", pa.array(found, pa.list_(pa.string())))

    with Scratch(docs.sparkSession) as scratch:
        texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
        texts = scratch.keep(texts.select("toxic", "text").mapInArrow(run, "toxic int, terms array<string>"))
        sizes = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
        if not sizes:
            return ToxicityModel({}, -np.inf)
        clean, toxic = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
        spread = texts.select("toxic", F.explode("terms").alias("term")).groupBy("term")
        spread = spread.agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("texts"))
        # How far apart the shares of toxic and clean texts with the term are, in standard deviations.
        apart = f"""(in_toxic / {toxic} - (texts - in_toxic) / {clean})
            / sqrt((in_toxic + 1) / {toxic}D / {toxic} + (texts - in_toxic + 1) / {clean}D / {clean})"""
        telling = spread.withColumn("apart", F.expr(apart)).where(f"texts >= {LEAST_TEXTS} and apart >= {LEAST_APART}")
        best = telling.orderBy(F.desc("apart"), "term").limit(TERMS)
        chosen = sorted(row.term for row in best.select("term").collect())
        has = F.array_intersect("terms", F.lit(chosen) if chosen else F.array().cast("array<string>"))
        rows = texts.select("toxic", has.alias("terms")).orderBy("toxic", "terms").collect()
    place = {term: i for i, term in enumerate(chosen)}
    present = np.zeros((len(rows), len(chosen)))
    for i, row in enumerate(rows):
        present[i, [place[term] for term in row.terms]] = 1
    label = np.array([row.toxic for row in rows], np.float64)
    # Sampled texts of each kind weigh together as much as all labelled ones of that kind.
    weight = np.array([counts[row.toxic] / sizes[row.toxic] for row in rows]) / sum(counts.values())
    *weights, intercept = fit(label, present, weight).tolist()
    return ToxicityModel(dict(zip(chosen, weights, strict=True)), intercept)


def score_toxicity(docs: DataFrame, letters: np.ndarray, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) of every document's whole text.

    Reads ``doc_id`` and ``text``. ``score`` is the chance, from 0 to 1, that the text is
    toxic; ``predicted`` is 1 from a score of 0.3 on. Null and empty texts get the score of
    a text without telling words. Repeated rows are each answered, other columns ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(Restorer(letters), model.weights)
        for batch in in_parts(batches):
            scores = [model.score(finder.terms(text.as_py() or "")) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
