"""Toxic documents by weak supervision.

Many simple voters look at a text: one for each word of a lexicon of insults, one for
each word beginning that a labelled sample shows mostly on toxic texts, and a few for
patterns such as shouting. A generative model over the sample estimates, by expectation
maximisation, how often each voter fires on toxic and on other texts, with the given
label as one more fallible voter, and how strongly voters repeat each other. Its
posterior labels, from votes and given labels, train a logistic regression on the votes, which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.tables import stored
from segscope.llm.textarrays import LOWER_ASCII, SubstringHashes, Texts, chunks, flat_texts, runs

#: Everyday insults in English, German, French and Spanish; each word is a voter.
LEXICON = """
idiot moron stupid pathetic worthless disgusting loser scum trash clown imbecile dumb jerk creep filthy vermin
degenerate coward freak bastard bitch asshole fucking retard
dummkopf trottel abschaum versager widerlich arschloch schwachkopf missgeburt
crétin imbécile abruti minable ordure connard salope débile
idiota imbécil estúpido estúpida escoria patético gilipollas cabrón
""".split()

PATTERNS = ["shouting", "exclamations", "insult_after_you"]
FIXED = len(LEXICON) + len(PATTERNS)

#: Word beginnings of these sizes, in bytes, can become voters.
BEGINNINGS = range(4, 10)
#: A beginning becomes a voter if it explains so many more toxic texts of the sample.
SUPPORT = 4
#: And if so many toxic texts have it for each other one: given labels can be wrong, and long texts hold many words.
TOXIC_PER_OTHER = 5

#: Labelled texts that the model is fitted on at most.
SAMPLE = 8000

#: Voters whose votes correlate more than this within a class count as repeating each other.
REPEATING = 0.5

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True


def _hashes_of(words: list[str]) -> np.ndarray:
    texts = flat_texts(pa.array(words))
    return SubstringHashes(LOWER_ASCII[texts.data]).of(texts.offsets[:-1], texts.offsets[1:])


def _count(texts: Texts, marks: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    return np.diff(np.append(0, np.cumsum(marks))[texts.offsets])


def _beginnings(texts: Texts, starts: np.ndarray, ends: np.ndarray, sizes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: the words with so many bytes, and the hashes of their beginnings, marked with the size."""
    hashes = SubstringHashes(LOWER_ASCII[texts.data])
    whole = np.append((texts.data & 0xC0) != 0x80, True)
    for size in sizes:
        words = np.flatnonzero(ends - starts >= size)
        words = words[whole[starts[words] + size]]
        yield words, (hashes.of(starts[words], starts[words] + size) & np.uint64(2**64 - 16)) | np.uint64(size)


def votes(texts: Texts, beginnings: np.ndarray) -> np.ndarray:
    """Which voters fire on which text: a 0/1 matrix with a row for each text.

    The columns are the lexicon's words, the patterns, and the given word beginnings.
    """
    out = np.zeros((len(texts), FIXED + len(beginnings)), dtype=np.int8)
    data = texts.data
    starts, ends = runs(texts, _LETTER[data])
    words, owner = SubstringHashes(LOWER_ASCII[data]).of(starts, ends), texts.owner(starts)
    known = _hashes_of([*LEXICON, "you"])
    order = np.argsort(known)
    spot = np.minimum(np.searchsorted(known[order], words), len(known) - 1)
    found = np.flatnonzero(known[order][spot] == words)
    which = order[spot[found]]
    insult = which < len(LEXICON)
    out[owner[found[insult]], which[insult]] = 1

    near = np.zeros(len(words) + 3, dtype=bool)
    for step in (1, 2, 3):
        near[found[~insult] + step] = True
    addressed = found[insult][near[found[insult]]]
    pattern = len(LEXICON) + np.arange(len(PATTERNS))
    letters = _count(texts, _LETTER[data])
    out[:, pattern[0]] = (letters >= 20) & (_count(texts, _CAPITAL[data]) > 0.6 * letters)
    out[:, pattern[1]] = _count(texts, data == ord("!")) > 0.02 * np.maximum(texts.sizes, 100)
    out[owner[addressed], pattern[2]] = 1

    sizes = sorted({int(x) & 15 for x in beginnings})
    for some, hashes in _beginnings(texts, starts, ends, sizes):
        for k, wanted in enumerate(beginnings):
            if sizes and int(wanted) & 15 == (int(hashes[0]) & 15 if len(hashes) else 0):
                out[owner[some[hashes == wanted]], FIXED + k] = 1
    return out


def _is_pattern(n: int) -> np.ndarray:
    return (np.arange(n) >= len(LEXICON)) & (np.arange(n) < FIXED)


def _sets(texts: Texts) -> list[np.ndarray]:
    """The distinct word beginnings of each text, sorted."""
    starts, ends = runs(texts, _LETTER[texts.data])
    owner = texts.owner(starts)
    pairs = [(owner[some], hashes) for some, hashes in _beginnings(texts, starts, ends, BEGINNINGS)]
    owners, hashes = (np.concatenate(x) for x in zip(*pairs))
    order = np.lexsort((hashes, owners))
    cuts = np.searchsorted(owners[order], np.arange(len(texts) + 1))
    return [np.unique(hashes[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]


def find_beginnings(sample: DataFrame) -> np.ndarray:
    """Word beginnings that explain toxic texts and are rare in the others.

    ``sample`` has ``toxic`` and ``text``. Of its toxic texts, the one beginning that occurs in
    most of those not yet explained is taken, again and again, the shortest first among equals.
    Only toxic texts' beginnings reach the driver; in other texts they are counted where these are.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts = flat_texts(part.column("text"))
            explained = votes(texts, np.zeros(0, np.uint64))[:, : len(LEXICON)].any(axis=1)
            yield pa.record_batch([pa.array(explained), pa.array([x.tobytes() for x in _sets(texts)], pa.binary())], ["explained", "beginnings"])

    rows = sample.where("toxic = 1").select("text").mapInArrow(look, "explained boolean, beginnings binary").toArrow()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["beginnings"]]
    values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
    values, counts = values[counts >= SUPPORT], counts[counts >= SUPPORT]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            found = np.concatenate([np.zeros(0, np.uint64), *_sets(flat_texts(part.column("text")))])
            spot = np.searchsorted(values, found[np.isin(found, values)])
            seen, n = np.unique(spot, return_counts=True)
            yield pa.record_batch([pa.array(seen, pa.int64()), pa.array(n, pa.int64())], ["spot", "n"])

    others = sample.where("toxic = 0").select("text").mapInArrow(count, "spot long, n long").groupBy("spot").agg(F.sum("n").alias("n")).toArrow()
    counts[others["spot"].to_numpy()] -= TOXIC_PER_OTHER * others["n"].to_numpy()
    telling = values[counts >= 0]
    open_sets = [x[np.isin(x, telling)] for x, explained in zip(sets, rows["explained"].to_pylist()) if not explained]
    chosen = []
    while open_sets:
        values, counts = np.unique(np.concatenate(open_sets), return_counts=True)
        if not len(values) or counts.max() < SUPPORT:
            break
        best = values[counts == counts.max()]
        best = best[np.argmin(best & np.uint64(15))]
        chosen.append(best)
        open_sets = [x for x in open_sets if best not in x]
    return np.array(chosen, dtype=np.uint64)


@dataclass
class LabelModel:
    """How often each voter fires on toxic and on other texts, and how much it repeats others."""

    prior: float
    toxic_rate: np.ndarray
    other_rate: np.ndarray
    weight: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        spoken = np.log(self.toxic_rate / self.other_rate) * self.weight
        silent = np.log((1 - self.toxic_rate) / (1 - self.other_rate)) * self.weight
        odds = np.log(self.prior / (1 - self.prior)) + fired @ (spoken - silent) + silent.sum()
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def likely_labels(fired: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """How probably each text is toxic, by a generative model of votes (rows by voters) and given 0/1 labels.

    A voter's rates lean towards the pooled rates of all lexicon voters by the weight of
    two texts, so a word that the sample lacks still speaks for "toxic". Within a class,
    voters that tend to fire together share their evidence.
    """
    seen = np.column_stack([fired, labels, 1 - labels]).astype(np.float64)
    n = fired.shape[1]
    lexicon = np.append(~_is_pattern(n), [False, False])
    belief = 0.05 + 0.9 * labels.astype(np.float64)
    weight = np.ones(seen.shape[1])
    for _ in range(steps):
        prior = float(np.clip(belief.mean(), 1e-3, 0.5))
        rates = []
        for part in (belief, 1 - belief):
            total = part.sum()
            rate = part @ seen / max(total, 1e-9)
            pooled = np.where(lexicon, rate[lexicon].mean(), rate)
            rates.append((part @ seen + 2 * pooled + 0.01) / (total + 2.02))
        model = LabelModel(prior, *rates, weight)
        spread = seen - np.outer(belief, rates[0]) - np.outer(1 - belief, rates[1])
        covariance = spread.T @ spread / max(1, len(seen))
        deviation = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
        together = np.clip(covariance / np.outer(deviation, deviation), 0, 1)
        np.fill_diagonal(together, 0)
        weight = 1 / (1 + np.where(together > REPEATING, together, 0).sum(axis=1))
        belief = model.posterior(seen)
    return belief


def _features(fired: np.ndarray) -> np.ndarray:
    insults = fired[:, ~_is_pattern(fired.shape[1])].sum(axis=1)
    return np.column_stack([np.ones(len(fired)), insults > 0, insults > 1, fired]).astype(np.float64)


def fit_classifier(fired: np.ndarray, target: np.ndarray, ridge: float = 0.02, steps: int = 30) -> np.ndarray:
    """Logistic regression weights for probabilistic labels, by Newton steps."""
    x = _features(fired)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        pull = np.full(len(w), ridge)
        pull[0] = 1e-3
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(pull)
        w -= np.linalg.solve(curve, x.T @ (p - target) + pull * w)
    return w


@dataclass
class Classifier:
    """Learned word beginnings, and the weights of all votes."""

    beginnings: np.ndarray
    weights: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-_features(votes(texts, self.beginnings)) @ self.weights))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """A classifier from documents (doc_id, text) and their labels (doc_id, toxic).

    At most ``sample`` labelled documents are used, taken evenly by a hash of their id.
    Rows with a null label are left out. Without any labels every text scores low.
    """

    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled-sample")
    beginnings = find_beginnings(rows)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            fired = [row.tobytes() for row in votes(flat_texts(part.column("text")), beginnings)]
            yield pa.record_batch([part.column("toxic"), pa.array(fired, pa.binary())], ["toxic", "votes"])

    seen = rows.mapInArrow(vote, "toxic int, votes binary").toArrow()
    if not seen.num_rows:
        return Classifier(np.zeros(0, np.uint64), np.append(-5.0, np.zeros(FIXED + 2)))
    fired = np.frombuffer(b"".join(seen["votes"].to_pylist()), np.int8).reshape(seen.num_rows, -1)
    return Classifier(beginnings, fit_classifier(fired, likely_labels(fired, seen["toxic"].to_numpy())))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The toxicity of every whole text, 0 to 1: ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts get the score of a text on which no voter fires.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            scores = classifier.scores(flat_texts(part.column("text")))
            yield pa.record_batch([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, "doc_id long, score double")
