"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes with the counts
of the byte that followed.  A context that has not seen a byte escapes to the
next shorter one (escape method C, with exclusion), so every byte has an exact
code length in every language.  A text belongs to the language that codes it
in the fewest bits.

Training counts four-byte strings on the cluster.  The counts are then frozen
into sorted tables that hold only the contexts and bytes that each language has
shown, so no context has to go however many languages there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
ORDER = 3
#: Bytes of text scored at once.
BLOCK = 1 << 20


@dataclass
class Lengths:
    """Bits for keys in ascending order; a key is a language number above the four bytes of a string."""

    keys: np.ndarray
    bits: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is held, and its bits (0 if not)."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        held = self.keys[at] == keys
        return held, np.where(held, self.bits[at], 0.0)


@dataclass
class ContextModel:
    """Frozen code lengths of every language, for contexts of 0 to ``ORDER`` bytes.

    ``shown[k]`` codes a byte after a context of ``k`` bytes that it has
    followed; ``escapes[k]`` codes the step from such a context to the next
    shorter one.
    """

    languages: list[str]
    shown: list[Lengths]
    escapes: list[Lengths]

    def string_bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last byte of each four-byte string after the other three."""
        out = np.zeros((len(grams), len(self.languages)))
        for lang in range(len(self.languages)):
            left = np.arange(len(grams))
            for order in range(ORDER, -1, -1):
                string = grams[left] & ((1 << 8 * (order + 1)) - 1) | lang << 32
                held, bits = self.shown[order].find(string)
                out[left[held], lang] += bits[held]
                left, string = left[~held], string[~held]
                out[left, lang] += self.escapes[order].find(string >> 8 & ((1 << 8 * order) - 1) | lang << 32)[1]
            out[left, lang] += 8
        return out

    def code_lengths(self, texts: Iterable[bytes]) -> np.ndarray:
        """Bits that each language needs for each whole text; about ``BLOCK`` bytes are held at once."""
        total: list[np.ndarray] = []
        block: list[tuple[int, np.ndarray]] = []

        def score() -> None:
            grams = np.concatenate([g for _, g in block])
            different = np.unique(grams)
            bits, place, at = self.string_bits(different.astype(np.int64)), np.searchsorted(different, grams), 0
            for number, own in block:
                total[number] += bits[place[at : at + len(own)]].sum(axis=0)
                at += len(own)
            block.clear()

        size = 0
        for number, text in enumerate(texts):
            total.append(np.zeros(len(self.languages)))
            for at in range(0, len(text), BLOCK):
                block.append((number, four_bytes(text[max(0, at - ORDER) : at].rjust(ORDER, b"\0") + text[at : at + BLOCK])))
                size += len(block[-1][1])
                if size >= BLOCK:
                    score()
                    size = 0
        if block:
            score()
        return np.array(total).reshape(-1, len(self.languages))

    def predict(self, texts: Iterable[str]) -> list[tuple[str, float]]:
        """For each text the language that codes it shortest, and its share among all by probability."""
        bits = self.code_lengths(t.encode("utf-8", "surrogatepass") for t in texts)
        best = bits.argmin(axis=1)
        share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return [(self.languages[b], float(s)) for b, s in zip(best, share, strict=True)]


def four_bytes(text: bytes) -> np.ndarray:
    """Every four neighbouring bytes as one number."""
    x = np.frombuffer(text, np.uint8).astype(np.uint32)
    return x[:-3] << 24 | x[1:-2] << 16 | x[2:-1] << 8 | x[3:]


def count_strings(labelled: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each four-byte string occurs in the texts of each language: ``(lang, gram, n)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[bytes]] = {}
            for value, name in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                by_lang.setdefault(name, []).append(b"\0" * ORDER + value.as_py().encode("utf-8", "surrogatepass"))
            for name, texts in by_lang.items():
                gram, n = np.unique(np.concatenate([four_bytes(t) for t in texts]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"))
    counted = rows.mapInArrow(run, "lang string, gram bigint, n bigint")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def compile_model(counts: pa.Table) -> ContextModel | None:
    """Turn string counts ``(lang, gram, n)`` into frozen code lengths; every context and byte seen is kept."""
    if not counts.num_rows:
        return None
    names = counts["lang"].combine_chunks().dictionary_encode()
    found = names.dictionary.to_pylist()
    languages = sorted(found)
    lang = np.array([languages.index(name) for name in found], np.int64)[np.asarray(names.indices)] << 32
    gram, n = np.asarray(counts["gram"]), np.asarray(counts["n"])
    shown: list[Lengths] = []
    escapes: list[Lengths] = []
    for order in range(ORDER + 1):
        strings, which = np.unique(gram & ((1 << 8 * (order + 1)) - 1) | lang, return_inverse=True)
        seen = np.bincount(which, n)
        contexts, which = np.unique(strings >> 32 << 32 | strings >> 8 & ((1 << 8 * order) - 1), return_inverse=True)
        total, kinds = np.bincount(which, seen), np.bincount(which)
        # Whatever a context has shown cannot follow an escape from it, so the rest shares the whole chance.
        shorter = strings >> 32 << 32 | strings & ((1 << 8 * order) - 1)
        below = np.exp2(-shown[-1].find(shorter)[1]) if order else np.full(len(strings), 1 / 256)
        left = np.maximum(1 - np.bincount(which, below), 1e-12)
        shown.append(Lengths(strings, -np.log2(seen / (total + kinds)[which])))
        escapes.append(Lengths(contexts, -np.log2(kinds / (total + kinds) / left)))
    return ContextModel(languages, shown, escapes)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", rows_per_language: int = 5000) -> ContextModel | None:
    """Learn a model from labelled texts.

    Fits on about ``rows_per_language`` whole texts of each language, picked by
    a hash of ``key``; rows with a null text or language are left out.  Returns
    None if none are left.
    """
    rows = labelled.where(F.col(f"`{text}`").isNotNull() & F.col(f"`{lang}`").isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(F.col(f"`{lang}`")).count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, rows_per_language / n))])
    picked = rows.where(F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(1_000_000)) < share[F.col(f"`{lang}`")] * 1_000_000)
    return compile_model(count_strings(picked, text, lang).toArrow())


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(df: DataFrame, model: ContextModel | None, text: str = "text", prediction: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language of every whole text and a score from 0 to 1.

    The score is the probability of the predicted language if all are equally
    likely beforehand.  Null texts, texts without a letter, and all texts when
    there is no model get ``und`` and 0.  Columns of the two names are
    replaced; all other columns and repeated rows stay.
    """
    keep = [c for c in df.columns if c not in (prediction, score)]
    body = F.when(has_letter(F.col(f"`{text}`")), F.col(f"`{text}`")).alias("__text")
    frame = df.select(*[F.col(f"`{c}`") for c in keep], body)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema[:-1]), f"`{prediction}` string", f"`{score}` double"])
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = [(UNDETERMINED, 0.0)] * batch.num_rows
            if own is not None:
                known = np.flatnonzero(batch.columns[-1].is_valid())
                for i, result in zip(known, own.predict(t.as_py() for t in batch.columns[-1] if t.is_valid), strict=True):
                    found[i] = result
            made = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=[*keep, prediction, score])

    return frame.mapInArrow(run, schema)
