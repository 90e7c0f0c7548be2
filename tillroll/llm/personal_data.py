"""Find e-mail addresses, IP addresses, payment cards and phone numbers in texts.

Strict patterns find the well-formed ones.  A semi-Markov conditional random
field adds those written in other ways, such as phone numbers without a
country code.  It looks at short stretches of tokens around digits and scores
whole candidate segments by their features; dynamic programming over segments
of bounded length chooses boundaries and kinds together.  It learns from the
strict matches in a bounded sample of the corpus, from rewritten forms of
them, and from the digits around them that are none.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.sampling import excerpt, place
from tillroll.llm.tokens import text_batches
from tillroll.sources.tables import table_path

KINDS = ["email", "ip", "card", "phone"]
OTHER = "other"
Span = tuple[int, int, str]

#: Texts to learn from, about, and stretches taken from them at most.
SAMPLE = 3000
#: Characters taken from each of these texts at most.
SAMPLE_CHARS = 20_000
STRETCHES = 600
LONGEST_EXAMPLE = 200
EPOCHS = 6
#: Tokens of the longest segment, and of context around digits.
LONGEST = 14
CONTEXT = 2
#: Log-odds that a segment must have over being nothing.
SURE = 4.0

LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_")
DIGITS = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Well-formed personal data, leftmost and without overlaps within each kind, by start and then kind."""
    found, end = [], 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and (step := LOCAL.search(text, max(end, start - 64), start)) and step[0]:
            start = step.start()
            if len(step[0]) < 64:
                break
        if start < m.start():
            found.append((start, m.end(), "email"))
            end = m.end()
    if DIGITS.search(text):
        for m in IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((*m.span(), "ip"))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of tokens, as start and end, that lie within reach of a token of digits."""
    tokens: list[tuple[int, int]] = []
    far = 0
    for place in DIGITS.finditer(text):
        if place.start() < far:
            continue
        start = max(far, place.start() - 20)
        near = [m.span() for m in TOKEN.finditer(text, start, place.start() + 60)]
        first = next(i for i, (a, b) in enumerate(near) if a <= place.start() < b)
        if tokens and near[0][0] > tokens[-1][1] + 3:
            yield tokens
            tokens = []
        last = max(i for i, (a, _) in enumerate(near) if text[a].isdigit())
        tokens += near[max(0, first - CONTEXT) : last + 1 + CONTEXT]
        far = tokens[-1][1]
        if len(tokens) > 200:  # a table of numbers is taken in parts
            yield tokens
            tokens = []
    if tokens:
        yield tokens


def segment_features(text: str, tokens: list[tuple[int, int]], i: int, j: int) -> list[str]:
    """Features of tokens ``i`` to ``j`` as one segment."""
    start, end = tokens[i][0], tokens[j - 1][1]
    said = text[start:end]
    digits = re.sub("[^0-9]", "", said)
    groups = [len(g) for g in re.findall("[0-9]+", said)]
    before = text[max(0, start - 1) : start]
    return [
        "shape " + re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", lambda m: str(min(len(m[0]), 20)), said))[:40],
        f"digits {len(digits)}",
        f"groups {len(groups)}",
        f"marks {''.join(sorted(set(re.sub(r'[0-9]|[^\W_]', '', said))))}",
        f"check {12 <= len(digits) <= 19 and luhn(digits)}",
        f"bytes {len(groups) == 4 and all(int(g) < 256 for g in re.findall('[0-9]+', said) if len(g) < 4)}",
        f"cut {bool(before.strip()) and before.isalnum()} {text[end : end + 1].isalnum()}",
    ]


class SegmentModel:
    """Semi-Markov conditional random field whose segments are personal data or single other tokens."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def candidates(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, list[str]]]:
        """Segments that begin and end at a token with digits or a mark before them, with their features."""
        number = [text[a].isdigit() for a, _ in tokens]
        return [
            (i, j, segment_features(text, tokens, i, j))
            for i in range(len(tokens))
            if number[i] or text[tokens[i][0]] in "+("
            for j in range(i + 1, min(i + LONGEST, len(tokens)) + 1)
            if number[j - 1] and tokens[j - 1][1] - tokens[i][0] <= 40
        ]

    def scores(self, features: list[str]) -> list[float]:
        return [sum(self.weights.get((kind, f), 0.0) for f in features) for kind in KINDS]

    def learn(self, text: str, tokens: list[tuple[int, int]], truth: dict[tuple[int, int], str], rate: float) -> None:
        """One step of gradient ascent on the likelihood of the segments in ``truth``."""
        options = [(i, j, fs, self.scores(fs)) for i, j, fs in self.candidates(text, tokens)]
        n = len(tokens)
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0.0
        by_end, by_start = defaultdict(list), defaultdict(list)
        for i, j, _, scores in options:
            total = float(np.logaddexp.reduce(scores))
            by_end[j].append((i, total))
            by_start[i].append((j, total))
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + s for i, s in by_end[j])])
        for i in range(n - 1, -1, -1):
            behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[j] + s for j, s in by_start[i])])
        for i, j, features, scores in options:
            for kind, score in zip(KINDS, scores):
                step = (truth.get((i, j)) == kind) - float(np.exp(ahead[i] + score + behind[j] - ahead[n]))
                if abs(step) > 1e-3:
                    for f in features:
                        self.weights[kind, f] += rate * step

    def best(self, text: str, tokens: list[tuple[int, int]]) -> list[Span]:
        """The likeliest segments; one must beat being nothing by ``SURE``."""
        ending = defaultdict(list)
        for i, j, features in self.candidates(text, tokens):
            scores = self.scores(features)
            if (score := max(scores)) > SURE:
                ending[j].append((i, score, KINDS[scores.index(score)]))
        total: list[float] = [0.0]
        back: list[tuple[int, str]] = [(0, OTHER)]
        for j in range(1, len(tokens) + 1):
            options = [(total[j - 1], j - 1, OTHER), *((total[i] + s, i, kind) for i, s, kind in ending[j])]
            score, i, kind = max(options)
            total.append(score)
            back.append((i, kind))
        found, j = [], len(tokens)
        while j:
            i, kind = back[j]
            if kind != OTHER:
                found.append((tokens[i][0], tokens[j - 1][1], kind))
            j = i
        return found


def rewritten(said: str, kind: str) -> list[str]:
    """Other ways to write a strict match."""
    if kind == "phone":
        return [said.partition(" ")[2], re.sub("[() ]+", "-", said).strip("+-")]
    if kind == "card":
        digits = re.sub("[^0-9]", "", said)
        return [".".join(digits[k : k + 4] for k in range(0, len(digits), 4))]
    return []


def train(texts: list[str]) -> SegmentModel:
    """Learn from the strict matches in ``texts``, their rewritten forms and the digits that are neither."""
    examples = []
    for text in texts:
        spans = strict_spans(text)
        parts = [text[max(0, t[0][0] - 5) : t[-1][1] + 5] for t in stretches(text)]
        examples += [(part, strict_spans(part)) for part in parts if len(part) <= LONGEST_EXAMPLE]
        for start, end, kind in spans:
            for other in rewritten(text[start:end], kind):
                if DIGITS.search(other):
                    left, right = text[max(0, start - 15) : start], text[end : end + 15]
                    if not DIGITS.search(left + right):
                        examples.append((left + other + right, [(len(left), len(left) + len(other), kind)]))
    model = SegmentModel()
    rng = np.random.default_rng(5)
    chosen = [examples[i] for i in rng.permutation(len(examples))[:STRETCHES]]
    for epoch in range(EPOCHS):
        for text, spans in chosen:
            for tokens in stretches(text):
                starts, ends = {a: i for i, (a, _) in enumerate(tokens)}, {b: i + 1 for i, (_, b) in enumerate(tokens)}
                truth = {(starts[a], ends[b]): kind for a, b, kind in spans if a in starts and b in ends}
                model.learn(text, tokens, truth, rate=0.5 / (1 + epoch))
    model.weights = dict(model.weights)
    return model


def all_spans(text: str, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    """Strict spans, and these with the model's further ones, which overlap none of them."""
    strict = strict_spans(text)
    more = [s for tokens in stretches(text) for s in model.best(text, tokens)] if DIGITS.search(text) else []
    taken = sorted(strict)
    starts = np.array([s[0] for s in taken])
    reach = np.maximum.accumulate([s[1] for s in taken]) if taken else np.array([])
    free = [s for s in more if not (k := int(np.searchsorted(starts, s[1]))) or reach[k - 1] <= s[0]]
    return strict, sorted(strict + free, key=lambda s: (s[0], KINDS.index(s[2])))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every whole text.

    Counts and checksum are those of the strict matches; ``spans`` holds all,
    as ``kind:start:end`` in characters.  A missing text is empty.  The model
    learns from stretches of about ``sample`` texts with digits.
    """
    digits = documents.where(F.col("text").rlike("[0-9]")).select("doc_id", "text")
    share = min(1.0, sample / max(1, documents.count()))
    drawn = digits.where(place("doc_id") < share).select(excerpt("text", "doc_id", SAMPLE_CHARS).alias("text"))
    texts = sorted(r.text for r in drawn.toLocalIterator())
    shared = documents.sparkSession.sparkContext.broadcast(train(texts))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_batches(batches):
            rows = defaultdict(list)
            for text in batch.column("text").to_pylist():
                strict, spans = all_spans(text or "", model)
                for kind in KINDS:
                    rows[f"n_{kind}"].append(sum(s[2] == kind for s in strict))
                rows["base_sha256"].append(hashlib.sha256(written(strict).encode()).hexdigest())
                rows["spans"].append(written(spans))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **rows})

    return documents.select("doc_id", "text").mapInArrow(
        find,
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string",
    )


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(spark.read.parquet(table_path(base_dir, "documents")))
