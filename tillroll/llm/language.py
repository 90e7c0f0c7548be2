"""Tell a text's language from averaged embeddings of its letter groups.

Every letter with its neighbours, and every pair of letters, is hashed to a
row of an embedding table; their average goes through a linear softmax.  Both
are trained by stochastic gradient descent in numpy on a bounded sample of
labelled texts.  As the model is linear, table and classifier are multiplied
once, and a text of any length is a sum of table rows.

Part of the sample is held back to calibrate the model: a temperature makes
its scores honest, and a text is rejected if it scores below nearly all texts
that the model got right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.joins import broadcast_if_small
from tillroll.llm.sampling import excerpt, place
from tillroll.llm.tokens import text_batches
from tillroll.session import materialised
from tillroll.sources.tables import table_path

#: Labelled texts to learn from, about, and the characters taken from a random place of each.
SAMPLE = 4000
SAMPLE_CHARS = 4000

ROWS = 1 << 15
WIDTH = 16
STEPS = 1500
BATCH = 48
RATE = 4.0
#: Share of rightly told texts that rejection may cost, and the score that is always enough.
LOST = 0.001
ENOUGH = 0.5

UNKNOWN = "und"
AT_ONCE = 500_000

LETTER = np.array([chr(c).isalpha() for c in range(0x10000)])


def features(text: str) -> np.ndarray:
    """Table rows of a text's letter groups, two for each letter; other characters count as a space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = LETTER[np.minimum(codes, 0xFFFF)]
    if (rare := codes > 0xFFFF).any():
        letter[rare] = [chr(c).isalpha() for c in codes[rare]]
    codes = np.where(letter, codes, 32)
    at = np.flatnonzero(letter)
    two = codes[at] * np.uint32(0x9E3779B1) + codes[at + 1] * np.uint32(0x85EBCA77)
    three = two * np.uint32(0xC2B2AE3D) + codes[at - 1] * np.uint32(0x27D4EB2F) + np.uint32(1)
    return (np.concatenate([two, three]) >> np.uint32(17)).astype("i8")  # the top 15 bits


@dataclass
class LanguageModel:
    """``table`` holds each letter group's share of every language's score."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray | None:
        """One value per language, None for a text without letters."""
        total, count = np.zeros(len(self.languages)), 0
        for k in range(0, len(text), AT_ONCE):
            rows = features(text[k : k + AT_ONCE])
            total += self.table[rows].sum(0, dtype="f8")
            count += len(rows)
        return total / count + self.bias if count else None

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        logits = self.logits(text) if text and self.languages else None
        if logits is None:
            return UNKNOWN, 0.0
        shares = np.exp((logits - logits.max()) / self.temperature)
        return self.languages[int(shares.argmax())], float(shares.max() / shares.sum())


def train(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """Fit, calibrate and set the rejection threshold; every tenth text is held back for the latter two.

    Languages weigh the same however many texts they have.  Snippets of
    varied length are drawn, so that short texts are learned too.
    """
    rng = np.random.default_rng(seed)
    pairs = list(zip(texts, labels))
    held = pairs[::10]
    learned = [(rows, label) for i, (t, label) in enumerate(pairs) if i % 10 and len(rows := features(t))]
    languages = sorted({label for _, label in learned})
    by_language = [[rows for rows, label in learned if label == name] for name in languages]
    table = rng.normal(0, 0.1, (ROWS, WIDTH)).astype("f4")
    weights = rng.normal(0, 0.1, (WIDTH, len(languages))).astype("f4")
    bias = np.zeros(len(languages), dtype="f4")
    for step in range(STEPS if len(languages) > 1 else 0):
        rate = RATE * (1 - step / STEPS)
        truth = rng.integers(0, len(languages), BATCH)
        snippets = []
        for t in truth:
            rows = by_language[t][rng.integers(len(by_language[t]))].reshape(2, -1)
            size = min(rows.shape[1], int(rng.choice([10, 40, 150, 400])))
            start = rng.integers(0, rows.shape[1] - size + 1)
            snippets.append(rows[:, start : start + size].ravel())
        sizes = np.array([len(s) for s in snippets])
        rows = np.concatenate(snippets)
        mean = np.add.reduceat(table[rows], np.append(0, np.cumsum(sizes)[:-1])) / sizes[:, None]
        logits = mean @ weights + bias
        wrong = np.exp(logits - logits.max(1, keepdims=True))
        wrong /= wrong.sum(1, keepdims=True)
        wrong[np.arange(BATCH), truth] -= 1
        wrong /= BATCH
        back = (wrong @ weights.T / sizes[:, None]).astype("f4")
        weights -= (rate * 0.1 * mean.T @ wrong).astype("f4")
        bias -= (rate * 0.1 * wrong.sum(0)).astype("f4")
        np.subtract.at(table, rows, np.repeat(rate * 10 * back, sizes, axis=0))
    model = LanguageModel(languages, table @ weights, bias)
    _calibrate(model, [(t, label) for t, label in held if label in languages])
    return model


def _calibrate(model: LanguageModel, held: list[tuple[str, str]]) -> None:
    scored = [(logits, model.languages.index(label)) for t, label in held if (logits := model.logits(t)) is not None]
    if not scored:
        return
    logits, truth = np.array([x for x, _ in scored]), np.array([y for _, y in scored])
    logits -= logits.max(1, keepdims=True)

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return float(np.mean(np.log(np.exp(scaled).sum(1)) - scaled[np.arange(len(truth)), truth]))

    model.temperature = min(np.geomspace(0.5, 5, 24).tolist(), key=loss)
    shares = np.exp(logits / model.temperature)
    best = (shares.max(1) / shares.sum(1))[shares.argmax(1) == truth]
    model.threshold = min(ENOUGH, float(np.quantile(best, LOST))) if len(best) else ENOUGH


def learn(documents: DataFrame, sample: int = SAMPLE, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """A model from about ``sample`` rows of ``documents`` that have a ``text`` and a ``lang``.

    Half of the sample is drawn from all rows and half in equal numbers from
    each language, so that a rare one is learned however large the table is.
    """
    labelled = documents.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"))
    overall = sizes.agg(F.sum("_rows").alias("_all"), F.count(F.lit(1)).alias("_languages"))
    share = sample / 2 / F.col("_all") + sample / 2 / F.col("_languages") / F.col("_rows")
    shares = materialised(sizes.crossJoin(F.broadcast(overall)).select("lang", share.alias("_share")), "language-shares")
    rows = labelled.select("doc_id", "text", "lang").join(broadcast_if_small(shares), "lang").where(
        place("doc_id") < F.col("_share")
    ).select("doc_id", excerpt("text", "doc_id", chars).alias("text"), "lang").toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending"), ("text", "ascending")])
    return train(rows.column("text").to_pylist(), rows.column("lang").to_pylist())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every whole text.

    A text that is missing or has no letter is ``und`` with score 0 and not
    accepted.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_batches(batches):
            found = [known.predict(t) for t in batch.column("text").to_pylist()]
            names, scores = [x for x, _ in found], [x for _, x in found]
            accepted = [x != UNKNOWN and y >= known.threshold for x, y in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names), pa.array(scores), pa.array(accepted)],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        per_batch, "doc_id long, lang_pred string, score double, accepted boolean"
    )


def only_accepted(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``documents`` whose text is told with enough confidence, as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_batches(batches):
            found = [known.predict(t) for t in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([x != UNKNOWN and y >= known.threshold for x, y in found]))

    return documents.mapInArrow(per_batch, documents.schema)


def held_out() -> Column:
    """True for the quarter of documents that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    model = learn(documents.where(~held_out()))
    return identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
