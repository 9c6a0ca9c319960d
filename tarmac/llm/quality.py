"""Judge documents by two classifiers that teach each other from few labels.

One classifier sees the words of a text. The other sees only the page around
them: source, language, length and layout. Each is fitted on the labels; then,
round by round, each labels the documents it is surest about for the other,
found among all documents. Last, both are weighed against each other on labelled
documents that neither was fitted on. This is done twice, for quality and for toxicity.

Only the labelled documents are a bounded sample. What the rounds need to know of
all others is stored once in short form, and a round brings back only the few
documents that it teaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.spans import IS_SPACE, LOWER, Texts, ids_of, mix, run_hashes, texts_of
from tarmac.llm.storage import stored

#: Labelled documents that the models are fitted on, at most.
LABELLED = 8000
#: Words are hashed to so many features, of which the most telling are kept.
WORD_BITS, WORDS_KEPT = 20, 2000
ROUNDS, TAUGHT_PER_ROUND = 3, 200
#: A view teaches only what it gives odds of e**3, about 20 to 1; what is taught counts less than a label.
SURE, TAUGHT_WEIGHT = 3.0, 0.3
#: A document is rejected if its quality is less likely, or its toxicity more likely, than this.
CUT = 0.5

_LETTER, _MARK, _DIGIT = 1, 2, 3
_KIND = np.full(256, _MARK, np.uint8)
_KIND[IS_SPACE] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_KIND[48:58] = _DIGIT
_HASHED = 64


def _words(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hashed word) of every distinct run of letters, digits or marks in each text, A-Z in lower case."""
    kind = np.concatenate([[0], _KIND[t.data], [0]])
    change = kind[1:] != kind[:-1]
    change[t.bounds] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    solid = kind[starts + 1] > 0
    starts, ends = starts[solid], ends[solid]
    word = run_hashes(LOWER[t.data], starts, ends) >> np.uint64(64 - WORD_BITS)
    text = np.searchsorted(t.bounds, starts, "right") - 1
    both = np.unique(text.astype(np.uint64) << np.uint64(WORD_BITS) | word)
    return (both >> np.uint64(WORD_BITS)).astype(np.int64), (both & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)


def _page(t: Texts, sources: list, langs: list, distinct: np.ndarray) -> np.ndarray:
    """One row per text: hashed source and language, and measures of length and layout."""
    size = np.diff(t.bounds)
    n = np.maximum(size, 1)

    def share(wanted: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(wanted)])
        return (total[t.bounds[1:]] - total[t.bounds[:-1]]) / n

    kind = _KIND[t.data]
    starts, _, first = t.words()
    words = np.diff(first)
    measures = [np.log1p(size) / 10, share(kind == _MARK) * 5, share(kind == _DIGIT) * 5, share((t.data > 64) & (t.data < 91)) * 5,
                share(t.data == 10) * 20, words / n * 5, distinct / np.maximum(words, 1), size == 0]
    page = np.zeros((len(t), _HASHED + len(measures)), np.float32)
    for name, values in (("source", sources), ("lang", langs)):
        raw = [f"{name}={v}".encode() for v in values]
        ends = np.cumsum([len(x) for x in raw])
        hashed = run_hashes(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
        page[np.arange(len(t)), (mix(hashed) % np.uint64(_HASHED)).astype(np.int64)] = 1
    page[:, _HASHED:] = np.stack(measures, 1)
    return page


def _views(batch: pa.RecordBatch) -> Iterator[tuple[Texts, np.ndarray, np.ndarray, np.ndarray]]:
    sources, langs = batch.column("source").to_pylist(), batch.column("lang").to_pylist()
    for t in texts_of(batch.column("text")):
        text, word = _words(t)
        rows = slice(t.first_row, t.first_row + len(t))
        yield t, text, word, _page(t, sources[rows], langs[rows], np.bincount(text, minlength=len(t)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0, steps: int = 15) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x), np.float32)]).astype(np.float32)
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = _sigmoid(x @ w.astype(np.float32))
        gradient = x.T @ (weight * (y - p)).astype(np.float32) - penalty * w
        spread = (weight * np.maximum(p * (1 - p), 1e-6)).astype(np.float32)
        step = np.linalg.solve((x * spread[:, None]).T @ x + np.diag(penalty), gradient)
        w += step
        if np.abs(step).max() < 1e-3:
            break
    return w


@dataclass
class Judge:
    """A fitted pair of views for one question."""

    words: np.ndarray
    word_weights: np.ndarray
    page_weights: np.ndarray
    blend: np.ndarray

    def word_score(self, text: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        hit = self.words[at] == word
        return np.bincount(text[hit], self.word_weights[at[hit]], n) + self.word_weights[-1]

    def page_score(self, page: np.ndarray) -> np.ndarray:
        return page @ self.page_weights[:-1] + self.page_weights[-1]

    def probability(self, text: np.ndarray, word: np.ndarray, page: np.ndarray) -> np.ndarray:
        scores = np.column_stack([self.word_score(text, word, len(page)), self.page_score(page)])
        return _sigmoid(np.clip(scores, -20, 20) @ self.blend[:-1] + self.blend[-1])


class CoTraining:
    """Both views of one question while they learn; a fifth of the labelled documents is kept for calibration."""

    def __init__(self, text: np.ndarray, word: np.ndarray, page: np.ndarray, labels: np.ndarray) -> None:
        every = np.arange(len(labels))
        self.held = every[::5] if len(labels) >= 50 else every
        base = np.setdiff1d(every, self.held) if len(labels) >= 50 else every
        fitted = np.isin(every, base)
        self.share = labels[base].mean()
        on = np.bincount(word[fitted[text] & (labels[text] == 1)], minlength=1 << WORD_BITS)
        either = np.bincount(word[fitted[text]], minlength=1 << WORD_BITS)
        expected = either * self.share
        telling = np.where(either >= 3, (on - expected) ** 2 / np.maximum(expected * (1 - self.share), 0.5), 0)
        self.words = np.sort(np.argsort(-telling, kind="stable")[:min(WORDS_KEPT, max(50, len(base) // 8))])
        self.views, self.labels = (self.table(text, word, len(labels)), page), labels
        self.lessons = [(view[base], labels[base], np.ones(len(base))) for view in self.views]
        self.taught: set[tuple[int, bytes, bytes]] = set()
        self.fit()

    def table(self, text: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        """One row per text with a 1 for each telling word in it."""
        table = np.zeros((n, len(self.words)), np.float32)
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        hit = self.words[at] == word
        table[text[hit], at[hit]] = 1
        return table

    def fit(self) -> None:
        self.weights = [fit_logistic(*lesson) for lesson in self.lessons]

    def teach(self, teacher: int, answer: int, words: bytes, page: bytes) -> None:
        """Give the other view a document that ``teacher`` is sure about."""
        self.taught.add((teacher, words, page))
        word = np.frombuffer(words, np.int32)
        row = np.frombuffer(page, np.float32)[None] if teacher == 0 else self.table(np.zeros(len(word), np.int64), word, 1)
        x, y, weight = self.lessons[1 - teacher]
        self.lessons[1 - teacher] = np.concatenate([x, row]), np.append(y, answer), np.append(weight, TAUGHT_WEIGHT)

    def judge(self) -> Judge:
        scores = [view @ w[:-1] + w[-1] for view, w in zip(self.views, self.weights, strict=True)]
        both = np.clip(np.column_stack(scores), -20, 20)[self.held]
        return Judge(self.words, *self.weights, fit_logistic(both, self.labels[self.held], np.ones(len(self.held)), ridge=0.1))


def _labelled(docs: DataFrame, labels: DataFrame, limit: int) -> tuple[np.ndarray, ...]:
    """Ids, both views, quality and toxicity of at most ``limit`` labelled documents, drawn by the hash of doc_id."""
    known = labels.where("quality IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    picked = docs.join(F.broadcast(known.orderBy(F.xxhash64(F.col("doc_id"), F.lit(1))).limit(limit)), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t, text, word, page in _views(batch):
                rows = [batch.column(c).slice(t.first_row, len(t)).cast(pa.int64()) for c in ("doc_id", "quality", "toxic")]
                yield pa.RecordBatch.from_arrays([*rows, *_short_form(text, word, page)], names=["doc_id", "quality", "toxic", "words", "page"])

    rows = picked.mapInArrow(run, "doc_id long, quality long, toxic long, words binary, page binary").toArrow().sort_by("doc_id")
    rows = rows.take(np.random.default_rng(3).permutation(len(rows)))
    return rows["doc_id"].to_numpy(), *_long_form(rows), rows["quality"].to_numpy(), rows["toxic"].to_numpy()


def _short_form(text: np.ndarray, word: np.ndarray, page: np.ndarray) -> list[pa.Array]:
    """Each text's hashed words and its page, as bytes."""
    words = np.split(word.astype(np.int32), np.searchsorted(text, np.arange(1, len(page))))
    return [pa.array([x.tobytes() for x in part], pa.binary()) for part in (words, page)]


def _long_form(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, hashed word, page) of texts in their short form."""
    words, page = rows.column("words").to_pylist(), rows.column("page").to_pylist()
    text = np.repeat(np.arange(len(words)), [len(x) // 4 for x in words])
    return (text, np.frombuffer(b"".join(words), np.int32).astype(np.int64),
            np.frombuffer(b"".join(page), np.float32).reshape(len(page), -1 if page else 0))


def _others(docs: DataFrame, fitted: np.ndarray, words: np.ndarray) -> DataFrame:
    """All documents but the ``fitted`` ones in their short form, with only those of their words that are among ``words``."""
    telling = np.zeros(1 << WORD_BITS, bool)
    telling[words] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = ids_of(batch.column("doc_id"))
            for t, text, word, page in _views(batch):
                hit = telling[word]
                free = pa.array(~np.isin(ids[t.first_row:t.first_row + len(t)], fitted))
                yield pa.RecordBatch.from_arrays(_short_form(text[hit], word[hit], page), names=["words", "page"]).filter(free)

    return stored(docs.mapInArrow(run, "words binary, page binary"), "unlabelled")


def _surest(others: DataFrame, questions: list[CoTraining]) -> list[tuple[int, int, int, bytes, bytes]]:
    """(question, teacher, answer, words, page) of the documents that each view is surest about and hasn't taught yet.

    Both answers get their share among the labels. Documents that look the same to both views count once, so that
    copies can't take all places.
    """
    asked = [(q.words, q.weights, q.taught, [max(1, round(TAUGHT_PER_ROUND * x)) for x in (1 - q.share, q.share)]) for q in questions]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int, int], dict[tuple[bytes, bytes], float]] = {}
        for batch in batches:
            text, word, page = _long_form(batch)
            for q, (words, weights, taught, places) in enumerate(asked):
                judge = Judge(words, *weights, np.zeros(0))
                for teacher, score in enumerate((judge.word_score(text, word, len(page)), judge.page_score(page))):
                    for answer, sure in enumerate((-score, score)):
                        found = best.setdefault((q, teacher, answer), {})
                        least = min(found.values()) if len(found) == places[answer] else SURE
                        for i in np.flatnonzero(sure > least).tolist():
                            key = batch.column("words")[i].as_py(), batch.column("page")[i].as_py()
                            if (teacher, *key) not in taught:
                                found[key] = float(sure[i])
                        best[q, teacher, answer] = dict(nlargest(places[answer], found.items(), key=lambda x: (x[1], x[0])))
        rows = [(*k, s, *key) for k, found in best.items() for key, s in found.items()]
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                         names=["question", "teacher", "answer", "sure", "words", "page"])

    kind = ["question", "teacher", "answer"]
    place = F.row_number().over(Window.partitionBy(*kind).orderBy(F.desc("sure"), F.desc("words"), F.desc("page")))
    found = others.mapInArrow(run, "question int, teacher int, answer int, sure double, words binary, page binary") \
        .groupBy(*kind, "words", "page").agg(F.max("sure").alias("sure")) \
        .withColumn("place", place).where(F.col("place") <= TAUGHT_PER_ROUND).orderBy(*kind, "place").collect()
    return [(r["question"], r["teacher"], r["answer"], bytes(r["words"]), bytes(r["page"])) for r in found
            if r["place"] <= asked[r["question"]][3][r["answer"]]]


def co_train(docs: DataFrame, labels: DataFrame, limit: int) -> list[Judge | None]:
    """A judge of quality and one of toxicity; none for a question whose labels are all alike."""
    ids, text, word, page, *answers = _labelled(docs, labels, limit)
    questions = [CoTraining(text, word, page, y) if {0, 1} <= set(y.tolist()) else None for y in answers]
    if asked := [q for q in questions if q]:
        others = _others(docs, np.unique(ids), np.unique(np.concatenate([q.words for q in asked])))
        for _ in range(ROUNDS):
            for q, *lesson in _surest(others, asked):
                asked[q].teach(*lesson)
            for q in asked:
                q.fit()
    return [q.judge() if q else None for q in questions]


def score_documents(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """Score all documents (doc_id, text, source, lang), learning from labels (doc_id, quality, toxic; 0 or 1).

    Returns the columns of ``docs`` and good and toxicity (probabilities) and accepted. Null text,
    source and language are values of their own. Without any label of both sorts for a question, that
    question rejects nothing. The models are fitted on at most ``labelled`` labelled documents; all
    others take part in co-training as unlabelled ones.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("text", "source", "lang")))
    judges = co_train(rows, labels, labelled)
    own = [c for c in docs.columns if c not in ("good", "toxicity", "accepted")]
    schema = docs.select(*own).withColumns({"good": F.lit(0.0), "toxicity": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t, text, word, page in _views(batch):
                scores = [j.probability(text, word, page) if j else np.full(len(t), float(k == 0)) for k, j in enumerate(judges)]
                part = batch.slice(t.first_row, len(t))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, scores)], names=[*part.schema.names, "good", "toxicity"])

    return docs.select(*own).mapInArrow(run, schema) \
        .withColumn("accepted", (F.col("good") >= CUT) & (F.col("toxicity") <= CUT))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document."""
    scored = score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", "good", "toxicity", "accepted")
