"""Toxicity scores from a support vector machine on a subsequence string kernel.

The kernel compares two words by the letter triples they share in order, gaps
allowed; each triple counts less the further it is spread (Lodhi et al., "Text
Classification using String Kernels"). A word with characters inserted or
replaced therefore stays close to the original. Letters only are compared, in
lower case and without accents, and letters written singly ("x y z") are joined
to one word first. Scripts that are written without spaces are compared by pairs of
letters.

Landmark words give every word coordinates (Nystrom approximation), and a linear
support vector machine separates them. Labels belong to whole texts, so training
must find out which words matter: all words that toxic texts have much more often than
clean ones are examples, with margins that grow with how much more often, and a toxic
text without any is stood for by its worst word. The words of clean texts are all
examples of clean ones. The score of a text is a probability that follows from its worst
words: one that is surely toxic is enough, of doubtful ones it takes several. Both kernel
and machine are linear in the triples, so scoring needs one table of weights.

Null and empty texts get the lowest score. Repeated rows get equal scores. An
empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stageflow.llm.storage import spare_name

#: Edges of a word, numbered with a to z in between.
START, FINISH = 0, 27
LETTERS = 28
#: Rows of the table for triples with letters of other scripts, which share them by hash.
OTHER_TRIPLES = 10_007
TRIPLES = LETTERS ** 3 + OTHER_TRIPLES
DECAY = 0.6
#: Letters between the first and last of a triple, both included.
SPREAD = 7
#: Longer words are compared by overlapping parts of this length.
LONGEST = 22

SINGLE_LETTERS = re.compile(r"(?<!\w)[^\W\d_](?:[^\w\n]{1,3}[^\W\d_](?!\w)){2,}")
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Thai, Lao, Burmese, Khmer, kana and Han characters.
UNSPACED = re.compile(r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]")
#: Worst words of a text that its score follows from, each as far as its margin exceeds DOUBT.
WORST = 5
DOUBT = 0.5
#: Texts that must hold a word, and how much larger a share of toxic than of clean ones, for the word to be an example of toxic ones.
LEAST_TEXTS = 3
TIMES_MORE = 20


@cache
def triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j, k) of all triples of a word with edges, within SPREAD letters, and their weights.

    Weights are scaled so that a word without repeated triples has length one.
    """
    places = np.array([(i, j, k) for i in range(length) for k in range(i + 2, min(length, i + SPREAD)) for j in range(i + 1, k)])
    weights = DECAY ** (places[:, 2] - places[:, 0] - 2)
    return places.T, (weights / np.sqrt((weights ** 2).sum())).astype(np.float32)


def plain(word: str) -> str:
    """The letters of a word in lower case, without accents."""
    letters = NOT_LETTERS.sub("", word)
    return letters.lower() if letters.isascii() else NOT_LETTERS.sub("", unicodedata.normalize("NFD", letters.lower()))


def by_length(words: list[str], most: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Kernel coordinates: for words of one length their numbers, their triples (one column each) and the weights."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for n in np.unique(lengths):
        same = np.flatnonzero(lengths == n)
        for at in range(0, len(same), most):
            rows = same[at:at + most]
            letters = np.frombuffer("".join([words[i] for i in rows]).encode("utf-32-le"), dtype="<u4").astype(np.int64) - 96
            codes = np.full((len(rows), n + 2), START, dtype=np.int64)
            codes[:, 1:-1] = letters.reshape(len(rows), n)
            codes[:, -1] = FINISH
            (i, j, k), weights = triples(int(n) + 2)
            index = (codes[:, i] * LETTERS + codes[:, j]) * LETTERS + codes[:, k]
            other = (codes < START) | (codes > FINISH)
            if other.any():
                shared = LETTERS ** 3 + ((codes[:, i] * 1_000_003 + codes[:, j]) * 1_000_003 + codes[:, k]) % OTHER_TRIPLES
                index = np.where(other[:, i] | other[:, j] | other[:, k], shared, index)
            yield rows, index, weights


def coordinates(words: list[str], table: np.ndarray) -> np.ndarray:
    """The words' triples times `table`, which has one row per triple."""
    out = np.zeros((len(words), table.shape[1]), dtype=np.float32)
    for rows, index, weights in by_length(words, 1024):
        for column, weight in zip(index.T, weights):
            out[rows] += weight * table[column]
    return out


def landmark_table(words: list[str]) -> np.ndarray:
    """The triples of each word as a dense column."""
    out = np.zeros((TRIPLES, len(words)), dtype=np.float32)
    for rows, index, weights in by_length(words):
        np.add.at(out, (index, rows[:, None]), weights)
    return out


def with_insertions(words: list[str], rng: np.random.Generator) -> list[str]:
    """Each word with one more letter somewhere inside, as in attempts to hide it; a single letter gets it at its end."""
    at = [int(rng.integers(1, max(len(w), 2))) for w in words]
    return [w[:i] + chr(97 + int(rng.integers(26))) + w[i:] for w, i in zip(words, at)]


@dataclass
class ToxicWords:
    """A trained scorer: weights of the triples, and the line from evidence to log-odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        out = np.full(len(words), self.bias)
        for rows, index, weights in by_length(words):
            out[rows] += self.weights[index] @ weights
        return out

    def probability(self, looks: float) -> float:
        return 1 / (1 + math.exp(-min(max(self.slope * looks + self.offset, -30.0), 30.0)))


def words_in(text: str) -> set[str]:
    """The words of a text to compare, each once: as written between spaces, and joined single letters."""
    words = set(text.split())
    words.update(SINGLE_LETTERS.findall(text))
    return words


def parts(word: str) -> list[str]:
    """What is compared of a word: its letters, in overlapping parts if it is very long or written without spaces."""
    letters = plain(word)
    size, step = (LONGEST, LONGEST // 2) if letters.isascii() or not UNSPACED.search(letters) else (2, 1)
    return [letters[i:i + size] for i in range(0, max(1, len(letters) - size + step), step)] if letters else []


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, wanted: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by accelerated gradient descent; `wanted` are the examples' margins."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    weight = weight / weight.sum()
    rate = 1 / (2 * np.linalg.eigvalsh((x * weight[:, None]).T @ x)[-1] + penalty)
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slack = np.maximum(0, wanted - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * ((weight * slack * y) @ x))
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w[:-1], float(w[-1])


def evidence(margins: Iterable[float]) -> float:
    """How toxic a text with words of these margins looks; words that are written in several ways count once."""
    worst = heapq.nlargest(WORST, set(margins))
    if not worst:
        return -math.inf
    return sum(m - DOUBT for m in worst if m > DOUBT) or worst[0] - DOUBT


def nystrom(words: list[str]) -> np.ndarray:
    """A table from triples to coordinates in which the kernel values of the landmark `words` are plain products."""
    base = landmark_table(words)
    values, vectors = np.linalg.eigh(base.T @ base)
    kept = values > 1e-4
    return base @ (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)


def fit_words(examples: Counter[str], wanted: dict[str, float], clean: list[str], landmarks: int, rng: np.random.Generator) -> ToxicWords:
    """Separate toxic words, counted in `examples` with the margins `wanted`, from `clean` ones."""
    toxic = list(examples)
    marks = [w for w, _ in examples.most_common(landmarks // 2)]
    project = nystrom([*marks, *clean[: landmarks - len(marks)]])
    x = coordinates([*toxic, *with_insertions(toxic, rng), *clean], project)
    y = np.concatenate([np.ones(2 * len(toxic)), -np.ones(len(clean))])
    counts = np.array([examples[w] for w in toxic]) / examples.total()
    margins = np.array([wanted[w] for w in toxic])
    w, bias = fit_svm(x, y, np.concatenate([2 * counts, counts, np.full(len(clean), 1.1 / len(clean))]),
                      np.concatenate([margins, margins, np.ones(len(clean))]))
    return ToxicWords((project @ w).astype(np.float32), bias)


def train(texts: list[str], toxic: list[int], landmarks: int = 600, negatives: int = 12_000, rounds: int = 3, seed: int = 0) -> ToxicWords:
    """Fit the scorer on labelled texts; `landmarks` and `negatives` bound the words used."""
    rng = np.random.default_rng(seed)
    bags = [sorted({p for w in words_in(t) for p in parts(w)}) for t in texts]
    bad, good = Counter(), Counter()
    for bag, label in zip(bags, toxic):
        (bad if label else good).update(bag)
    toxic_bags = [b for b, label in zip(bags, toxic) if label and b]
    clean_words = sorted(good)
    if not toxic_bags or not clean_words:
        return ToxicWords(np.zeros(TRIPLES, dtype=np.float32), 0.0, 0.0, 3.0 if toxic_bags else -3.0)
    n_clean = len(texts) - sum(toxic)
    times_more = {w: n * n_clean / ((good[w] + 1) * len(toxic_bags)) for w, n in bad.items()}
    telling = {w for w, n in bad.items() if n >= LEAST_TEXTS and times_more[w] > TIMES_MORE}
    # At first the word found in most toxic and fewest clean texts counts as the worst one.
    margin = {w: n / (1 + 20 * good[w]) for w, n in bad.items()}
    clean = [clean_words[i] for i in rng.permutation(len(clean_words))[:negatives]]
    every = sorted(set(bad) | set(good))
    for _ in range(rounds):
        examples = Counter()
        for b in toxic_bags:
            examples.update([w for w in b if w in telling] or [max(b, key=margin.__getitem__)])
        wanted = {w: min(max(math.log(max(times_more[w], 1), TIMES_MORE), 1), 3) for w in examples}
        scorer = fit_words(examples, wanted, clean, landmarks, rng)
        margin = dict(zip(every, scorer.margins(every).tolist()))
        # Clean words that look worst join the examples, so that they are learned as clean.
        worst = sorted(clean_words, key=margin.__getitem__, reverse=True)[: negatives // 4]
        clean = list(dict.fromkeys([*worst, *clean]))[:negatives]
    looks = np.array([evidence(map(margin.__getitem__, b)) if b else scorer.bias - 1 for b in bags])
    return calibrated(scorer, looks, np.array(toxic))


def calibrated(scorer: ToxicWords, looks: np.ndarray, toxic: np.ndarray, threshold: float = 0.7) -> ToxicWords:
    """Set the line to log-odds so that `threshold` falls on the evidence that errs least on the training texts."""
    order = np.argsort(looks)
    seen, label = looks[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(label)]) + np.concatenate([np.cumsum((1 - label)[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    at = int(best[0])
    below, above = seen[max(at - 1, 0)], seen[min(at, len(seen) - 1)]
    # Nearer to the clean texts: disguised words fall between them and the plain ones.
    cut = below + 0.45 * (above - below)
    slope = 4 / max(np.median(seen[label == 1]) - cut, 1e-3) if label.any() else 1.0
    return ToxicWords(scorer.weights, scorer.bias, slope, float(np.log(threshold / (1 - threshold)) - slope * cut))


class WordMargins(dict):
    """Margins of words, worked out when first asked for."""

    def __init__(self, scorer: ToxicWords, size: int = 600_000):
        super().__init__()
        self.scorer, self.size = scorer, size

    def learn(self, words: set[str]) -> None:
        """Make sure that all `words` have a margin; old ones are forgotten when there are too many."""
        new = list(words - self.keys())
        if len(self) + len(new) > self.size:
            self.clear()
            new = list(words)
        split = [parts(w) for w in new]
        flat = self.scorer.margins([p for s in split for p in s])
        at = 0
        for w, s in zip(new, split):
            self[w] = float(flat[at:at + len(s)].max()) if s else -np.inf
            at += len(s)


def score(docs: DataFrame, scorer: ToxicWords) -> DataFrame:
    """`doc_id` and `score` (0 to 1, higher: likelier toxic) of every row of `docs`."""
    return _with_score(docs.select(F.col("doc_id").cast("long"), "text"), scorer, "score").select("doc_id", "score")


def keep_clean(docs: DataFrame, scorer: ToxicWords, threshold: float = 0.7) -> DataFrame:
    """The rows of `docs` that score below `threshold`, with all their columns."""
    name = spare_name(docs, "score")
    return _with_score(docs, scorer, name).filter(F.col(name) < threshold).select(docs.columns)


def _with_score(docs: DataFrame, scorer: ToxicWords, name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(scorer)  # a fixed size: one weight per triple

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margins = WordMargins(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                bags = [words_in(t or "") for t in part["text"].to_pylist()]
                margins.learn(set().union(*bags))
                scores = [shared.value.probability(evidence(map(margins.__getitem__, b))) for b in bags]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, name])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = 1500, max_chars: int = 10_000) -> DataFrame:
    """Texts to train on with `toxic` (0 or 1): at most `per_class` toxic and twice as many others.

    They are chosen by a hash of `doc_id`, so the sample is the same each time.
    Texts over `max_chars` characters are left out of training (never of scoring).
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).alias("draw"))
    rows = dict(known.groupBy("toxic").count().collect())

    def some(label: int, n: int) -> DataFrame:
        # Few more rows than are wanted lie below this bound, however many there are.
        bound = (1 << 30) * (1.2 * n + 100) / max(rows.get(label, 0), 1)
        return known.filter((F.col("toxic") == label) & (F.col("draw") < bound)).orderBy("draw", "doc_id").limit(n)

    # At most three times `per_class` short rows, so the documents need not be shuffled to find their texts.
    drawn = some(1, per_class).union(some(0, 2 * per_class)).select("doc_id", "toxic")
    return docs.join(F.broadcast(drawn), "doc_id").filter(F.char_length("text") <= max_chars).select("text", "toxic").orderBy("text", "toxic")


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicWords:
    """Train a scorer on a bounded sample of `docs` that `labels` covers."""
    rows = labelled_sample(docs, labels, per_class).collect()
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])
