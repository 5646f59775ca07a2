"""Toxicity scores that see through disguised spelling.

Writers hide words by look-alike characters ("1d10t"), blanks ("i d i o t") and
repeated letters ("idiiiot").  Each suspicious word is a noisy signal: its
possible readings form a lattice, and a Viterbi search under a character
language model of the corpus finds the likeliest one.  Spelled-out letters may
hold several words; their lattice also has the word boundaries, and how often
words occur decides between them.  The restored words are then scored by a logistic model over word stems.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.session import materialize, release

#: Letters that a character may stand for in disguised spelling.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
EDGES = ".,;:?\"'()[]{}<>«»“”!…-_*~"
#: Letters with gaps between them; punctuation may stand at both ends.
SPACED = re.compile(r"(?<![^\s%s])(?:[^\W_]|[@$!|+])(?:[ ._*-]{1,2}(?:[^\W_]|[@$!|+])){2,}(?![^\s%s])" % ((re.escape(EDGES),) * 2))
#: Cheap to find, and in every match of SPACED.
SPACED_START = re.compile(r"[ ._*-][^\W_][ ._*-]|[ ._*-][@$!|+][ ._*-]")
#: Matches words with both letters and look-alikes, or with three equal characters in a row.
INNER = re.compile("(?=[^a-zà-ÿ]*[a-zà-ÿ])[^{0}]*[{0}]|.*?(.)\\1\\1".format(re.escape("".join(LOOKALIKES))), re.DOTALL)
RUN = re.compile(r"(.)\1*", re.DOTALL)
STEMS = (4, 5, 6)
CACHE_ENTRIES = 400_000
#: The classifier has a task for so many examples; in each of its steps every task sends a number for every stem.
EXAMPLES_PER_TASK = 100_000
#: Bits that reading a character as another, or a run of letters as shorter, costs.
READING = 1.0
#: Bits that an unknown word costs, and each of its letters.
UNKNOWN_WORD, UNKNOWN_LETTER = 12.0, 5.0


def byte_classes() -> np.ndarray:
    """64 classes of bytes of lower-cased text: other, letters, digits, look-alike signs, bytes of non-ASCII characters."""
    kinds = np.zeros(256, np.int64)
    for i, c in enumerate("abcdefghijklmnopqrstuvwxyz0123456789@$!|+'-.,"):
        kinds[ord(c)] = i + 1
    kinds[128:] = 48 + np.arange(128) % 16
    return kinds


CLASSES = byte_classes()


def count_triples(pieces: list[bytes]) -> np.ndarray:
    """How often each triple of byte classes occurs inside the pieces; none spans two of them."""
    x = CLASSES[np.frombuffer(b"".join(pieces), np.uint8)]
    triples = (x[:-2] * 64 + x[1:-1]) * 64 + x[2:]
    inside = np.ones(len(x), bool)
    ends = np.cumsum([len(piece) for piece in pieces])
    inside[ends - 1] = inside[np.maximum(ends - 2, 0)] = False
    return np.bincount(triples[inside[: len(triples)]], minlength=64**3)


def count_characters(df: DataFrame, text: str = "text") -> np.ndarray:
    """How often each byte class follows two others in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(64**3, np.int64)
        pieces, size = [], 0
        for batch in batches:
            for value in batch.column(0):
                raw = b" " + (value.as_py() or "").lower().encode("utf-8", "surrogatepass") + b" "
                for at in range(0, len(raw), 1 << 20):
                    pieces.append(raw[at : at + (1 << 20) + 2])
                    size += len(pieces[-1])
                    if size >= 1 << 20:  # a table of all triples costs more than the triples of a short text
                        counts += count_triples(pieces)
                        pieces, size = [], 0
        if pieces:
            counts += count_triples(pieces)
        code = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(counts[code])], names=["code", "n"])

    rows = df.select(F.col(f"`{text}`")).mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    counts = np.zeros(64**3)
    for code, n in rows.collect():  # at most one row for each of 64 ** 3 codes
        counts[code] = n
    return counts


@dataclass
class SpellingModel:
    """Restores disguised words; ``bits`` holds the code length of a class after two others."""

    bits: np.ndarray
    known: dict[str, list[str]] = field(default_factory=dict)
    flat: list[float] = field(default_factory=list)
    vocabulary: dict[str, float] = field(default_factory=dict)
    prefixes: set[str] = field(default_factory=set)

    @classmethod
    def of(cls, counts: np.ndarray) -> SpellingModel:
        three = counts.reshape(64, 64, 64)
        two, one = three.sum(axis=0), three.sum(axis=(0, 1))
        p = (one + 1) / (one.sum() + 64)
        p = (two + 8 * p) / (two.sum(axis=1, keepdims=True) + 8)
        p = (three + 8 * p) / (three.sum(axis=2, keepdims=True) + 8)
        return cls(-np.log2(p))

    def restore(self, word: str) -> str:
        """The likeliest reading of a lower-cased word."""
        if not self.flat:
            self.flat = self.bits.ravel().tolist()
        flat = self.flat
        best, done, longest = {0: (0.0, "")}, [], 64
        for run in RUN.finditer(word):
            char, n = run[1], len(run[0])
            readings = [(char * n, 0.0)]
            if n > 2 or (n > 1 and char in LOOKALIKES):
                readings += [(char, READING), (char * 2, READING)]
            readings += [(letter * k, READING * (1 + (k < n))) for letter in LOOKALIKES.get(char, "") for k in {1, min(n, 2)}]
            coded = [(reading, extra, CLASSES[list(reading.encode("utf-8", "surrogatepass"))].tolist()) for reading, extra in readings]
            now: dict[int, tuple[float, str]] = {}
            for state, (cost, path) in best.items():
                for reading, extra, classes in coded:
                    last, total = state, cost + extra
                    for c in classes:
                        code = last * 64 + c
                        total += flat[code]
                        last = code & 4095
                    if last not in now or total < now[last][0]:
                        now[last] = (total, path + reading)
            best = now
            if len(next(iter(best.values()))[1]) > longest:  # what all paths share is settled
                shared = len(commonprefix([path for _, path in best.values()]))
                done.append(next(iter(best.values()))[1][:shared])
                best = {state: (cost, path[shared:]) for state, (cost, path) in best.items()}
                longest = 64 + 2 * max(len(path) for _, path in best.values())
        return "".join(done) + min((cost + flat[state * 64], path) for state, (cost, path) in best.items())[1]

    def learn_words(self, counts: dict[str, int]) -> None:
        """Take over how often words occur, by which spelled-out letters are split."""
        whole = sum(counts.values())
        self.vocabulary = {word: math.log2(whole / n) for word, n in counts.items() if word}
        self.prefixes = {word[:n] for word in self.vocabulary for n in range(1, len(word) + 1)}

    def split(self, letters: str) -> list[str]:
        """The likeliest words behind letters that are written without word boundaries.

        A path is inside a known word (its state is the beginning read so far),
        between words (empty) or inside an unknown word (a blank).
        """
        best, done, longest = {"": (0.0, "")}, [], 64
        for at, char in enumerate(letters):
            now: dict[str, tuple[float, str]] = {}

            def reach(state: str, cost: float, path: str, now: dict[str, tuple[float, str]] = now) -> None:
                if state not in now or cost < now[state][0]:
                    now[state] = (cost, path)

            readings = [(char, 0.0), *((letter, READING) for letter in LOOKALIKES.get(char, ""))]
            for state, (cost, path) in best.items():
                if at and char == letters[at - 1]:
                    reach(state, cost + READING, path)
                if state in ("", " "):
                    reach(" ", cost + UNKNOWN_LETTER + (0 if state else UNKNOWN_WORD), path + (char if state else " " + char))
                for letter, extra in readings:
                    word = state.strip() + letter
                    if word in self.prefixes:
                        longer = path + (letter if state.strip() else " " + letter)
                        reach(word, cost + extra, longer)
                        if word in self.vocabulary:
                            reach("", cost + extra + self.vocabulary[word], longer)
            best = now
            if len(next(iter(best.values()))[1]) > longest:
                shared = len(commonprefix([path for _, path in best.values()]))
                done.append(next(iter(best.values()))[1][:shared])
                best = {state: (cost, path[shared:]) for state, (cost, path) in best.items()}
                longest = 64 + 2 * max(len(path) for _, path in best.values())
        return ("".join(done) + min(best[state] for state in ("", " ") if state in best)[1]).split()

    def tokens(self, text: str | None) -> set[str]:
        """The different words of a text as written, lower-cased; stretches of spelled-out letters are added with a blank between letters."""
        text = (text or "").lower()
        tokens = set(text.split())
        if SPACED_START.search(text):
            tokens |= {" ".join(re.sub(r"[ ._*-]", "", m[0])) for m in SPACED.finditer(text)}
        return tokens

    def read(self, token: str) -> list[str]:
        """The words of a token with their disguise removed."""
        bare = token.strip(EDGES)
        if " " in bare:
            return [word if word in self.vocabulary else self.restore(word).strip(EDGES) for word in self.split(bare.replace(" ", ""))]
        return [self.restore(bare).strip(EDGES) if INNER.match(bare) else bare]

    def words(self, text: str | None) -> set[str]:
        """The different words of a text, lower-cased and with disguises removed."""
        tokens = self.tokens(text)
        if len(self.known) > CACHE_ENTRIES:
            self.known.clear()
        for token in tokens.difference(self.known):
            self.known[token] = self.read(token)
        return set().union(*map(self.known.__getitem__, tokens))


def stems(word: str) -> set[str]:
    """What the classifier knows of a word: its beginnings and the word itself."""
    return {word[:n] + "-" for n in STEMS if len(word) > n} | {word}


@dataclass
class ToxicityModel:
    """A spelling model and logistic weights of word stems."""

    spelling: SpellingModel
    weights: dict[str, float]
    bias: float
    seen: set[str] = field(default_factory=set)
    telling: dict[str, frozenset[str]] = field(default_factory=dict)

    def features(self, text: str | None) -> set[str]:
        """The stems with a weight among the restored words of a text."""
        tokens = self.spelling.tokens(text)
        if len(self.seen) > CACHE_ENTRIES:
            self.seen.clear()
            self.telling.clear()
        new = tokens.difference(self.seen)
        self.seen |= new
        for token in new:
            if found := set().union(*map(stems, self.spelling.read(token))) & self.weights.keys():
                self.telling[token] = frozenset(found)
        return set().union(*map(self.telling.__getitem__, tokens & self.telling.keys()))

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        x = self.bias + sum(self.weights[f] for f in sorted(self.features(text)))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, x))))


def fit_logistic(examples: DataFrame, names: list[str], penalty: float = 0.1) -> tuple[dict[str, float], float]:
    """Weights and bias of a logistic regression on rows ``(found, label, n)``: the telling stems of a text, whether it is toxic, and how many texts are so."""
    total, rows = examples.agg(F.sum("n"), F.count("*")).first()
    examples = examples.coalesce(1 + rows // EXAMPLES_PER_TASK)
    vectors = CountVectorizerModel.from_vocabulary(names, "found", "features").transform(examples)
    fitted = LogisticRegression(labelCol="label", weightCol="n", regParam=penalty / total, standardization=False, maxIter=200, family="binomial").fit(vectors)
    return dict(zip(names, fitted.coefficients.toArray().tolist(), strict=True)), float(fitted.intercept)


def train(df: DataFrame, labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn spelling from all texts of ``df`` and toxicity from all ``labelled`` ones.

    The classifier keeps every stem that occurs in three toxic texts and tells
    of toxicity.  Rows without a label are left out; without any labelled row
    every text scores one half.
    """
    spelling = SpellingModel.of(count_characters(df, text))
    labelled = labelled.where(F.col(f"`{label}`").isNotNull()).select(F.col(f"`{text}`").alias("text"), (F.col(f"`{label}`").cast("int") > 0).cast("int").alias("label"))
    labelled = materialize(labelled, "labelled")
    sizes = dict(labelled.groupBy("label").count().collect())
    if not sizes:
        return ToxicityModel(spelling, {}, 0.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, frozenset[str]] = {}
        seen = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            names = list(seen[0] | seen[1])
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[s] for s in names], pa.int64()) for c in seen)], names=["stem", "clean", "toxic"])

        for batch in batches:
            for value, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                tokens = spelling.tokens(value.as_py())
                if len(known) > CACHE_ENTRIES // 4:
                    known.clear()
                for token in tokens.difference(known):
                    known[token] = frozenset().union(*map(stems, spelling.read(token)))
                seen[toxic].update(set().union(*map(known.__getitem__, tokens)))
                if len(seen[0]) + len(seen[1]) > CACHE_ENTRIES:
                    yield counted()
                    seen = Counter(), Counter()
        yield counted()

    counts = materialize(labelled.mapInArrow(count, "stem string, clean bigint, toxic bigint").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "stems")
    whole = F.col("clean") + F.col("toxic")
    common = counts.where((whole >= 3) & F.col("stem").rlike(r"^[\p{L}']+$"))
    spelling.learn_words(dict(common.select("stem", whole).collect()))
    odds = F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1))
    names = sorted(r["stem"] for r in counts.where((F.col("toxic") >= 3) & (odds > 1)).collect())
    release(counts)
    model = ToxicityModel(spelling, dict.fromkeys(names, 0.0), 0.0)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(model.features(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column(1)], names=["found", "label"])

    examples = materialize(labelled.mapInArrow(find, "found array<string>, label int").groupBy("found", "label").agg(F.count("*").cast("double").alias("n")), "examples")
    if names and len(sizes) > 1:
        model.weights, model.bias = fit_logistic(examples, names)
    else:
        share = min(max(sizes.get(1, 0) / sum(sizes.values()), 1e-6), 1 - 1e-6)
        model.bias = math.log(share / (1 - share))
    for done in (examples, labelled):
        release(done)
    return model


def score_texts(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add a score from 0 to 1 for every whole text, higher for likelier toxic.

    Null and empty texts get the score of a text without telling words.  A
    column named ``score`` is replaced; other columns and repeated rows stay.
    """
    keep = [c for c in df.columns if c != score]
    frame = df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema[:-1]), f"`{score}` double"])
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            scores = pa.array([own.score(t.as_py()) for t in batch.columns[-1]], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=[*keep, score])

    return frame.mapInArrow(run, schema)
