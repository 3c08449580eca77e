"""Language identification by a linear-chain conditional random field.

Every word of a text gets a language. Its features are hashed character
n-grams of one to four characters, those at its edges being its affixes, and
the word itself as an entry of the learned lexicon. Transition weights between
neighbouring words are learned too, from training sequences that switch
languages. Forward-backward gives each word's language probabilities, so text
that mixes languages is labelled word by word, and a text's language is the
one with the largest share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.shingles import mix
from tablekit.session import ship_package

SLOTS = 1 << 18
NGRAM = 4
TRAINING_ROWS = 300
TRAINING_CHARS = 20_000
SEQUENCE_WORDS = 2_000
UNKNOWN = "und"
_CHUNK_CHARS = 2_000_000
_CACHED_WORDS = 300_000
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Languages, feature weights (slots, languages) and transition weights."""

    languages: list[str]
    features: np.ndarray
    transitions: np.ndarray


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of words: a row per character position, and each word's first row.

    Columns are the n-grams that begin there and, at a word's first position,
    the whole word. Slot 0 stands for no feature.
    """
    codes = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    left = np.repeat(ends, sizes) - np.arange(len(codes))
    slots = np.zeros((len(codes), NGRAM + 1), dtype=np.int64)
    total = np.zeros(len(codes), dtype=np.uint64)
    for n in range(NGRAM):
        ahead = np.zeros_like(codes)
        ahead[:len(codes) - n] = codes[n:]
        total = mix(total * np.uint64(31) + ahead + np.uint64(n + 1))
        slots[:, n] = np.where(left > n, 1 + total % np.uint64(SLOTS - 1), 0)
    place = np.arange(len(codes), dtype=np.uint64) - np.repeat(starts, sizes).astype(np.uint64)
    whole = np.add.reduceat(mix(codes + (place << np.uint64(32))), starts)
    slots[starts, NGRAM] = 1 + whole % np.uint64(SLOTS - 1)
    return slots, starts


def emissions(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Sum of each word's feature weights, shape (words, languages)."""
    slots, starts = word_features(words)
    total = weights[slots[:, 0]]
    for n in range(1, slots.shape[1]):
        total = total + weights[slots[:, n]]
    return np.add.reduceat(total, starts, axis=0)


def forward_backward(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled forward and backward values of many sequences laid end to end.

    Returns forward, backward and the exponentials of the scores; forward times
    backward is proportional to a word's language probabilities.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves = np.exp(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
    for t, n in enumerate(active):
        rows = starts[:n] + t
        value = local[rows] if t == 0 else (forward[rows - 1] @ moves) * local[rows]
        forward[rows] = value / value.sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        rows = starts[:active[t + 1]] + t
        value = (backward[rows + 1] * local[rows + 1]) @ moves.T
        backward[rows] = value / value.sum(axis=1, keepdims=True)
    return forward, backward, local


def _switching(texts: list[tuple[list[str], int]], sequences: int, length: int, random: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Training sequences of one to three stretches, each from a random text."""
    words, labels = [], []
    for _ in range(sequences):
        cuts = np.sort(random.integers(1, length, random.choice(3, p=[0.5, 0.3, 0.2])))
        for size in np.diff([0, *cuts, length]):
            found, label = texts[random.integers(len(texts))]
            at = random.integers(max(1, len(found) - size))
            part = [found[(at + i) % len(found)] for i in range(size)]
            words += part
            labels += [label] * len(part)
    return words, np.array(labels)


def fit(rows: list[tuple[str, str]], steps: int = 150, batch: int = 64, length: int = 24, rate: float = 0.3) -> LanguageModel:
    """Train on (text, language) rows with AdaGrad."""
    languages = sorted({lang for _, lang in rows})
    texts = [(_WORD.findall(text.lower()), languages.index(lang)) for text, lang in rows]
    texts = [(words, label) for words, label in texts if words]
    count = max(1, len(languages))
    features, transitions = np.zeros((SLOTS, count), dtype=np.float32), np.zeros((count, count))
    squares, moved = np.full((SLOTS, count), 1e-2, dtype=np.float32), np.full((count, count), 1e-2)
    random = np.random.Generator(np.random.PCG64(11))
    by_language = [[t for t in texts if t[1] == k] for k in range(count)]
    texts = [own[i % len(own)] for own in by_language if own for i in range(max(map(len, by_language)))]
    starts = np.arange(0, batch * length, length)
    for _ in range(steps if texts else 0):
        words, labels = _switching(texts, batch, length, random)
        slots, first = word_features(words)
        scores = np.add.reduceat(features[slots].sum(axis=1), first, axis=0)
        forward, backward, local = forward_backward(scores, transitions, starts, np.full(batch, length))
        belief = forward * backward
        belief /= belief.sum(axis=1, keepdims=True)
        truth = np.eye(count)[labels]
        error = ((belief - truth) / batch).astype(np.float32)
        gradient = np.zeros_like(features)
        spread = np.repeat(error, np.diff(np.append(first, len(slots))), axis=0)
        for n in range(slots.shape[1]):
            np.add.at(gradient, slots[:, n], spread)
        gradient[0] = 0
        squares += gradient**2
        features -= rate * gradient / np.sqrt(squares)
        before = np.setdiff1d(np.arange(len(words)), starts + length - 1)
        joint = forward[before][:, :, None] * np.exp(transitions) * (local * backward)[before + 1][:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        change = (joint.sum(axis=0) - truth[before].T @ truth[before + 1]) / batch
        moved += change**2
        transitions -= rate * change / np.sqrt(moved)
    return LanguageModel(languages, features, transitions)


def fit_sample(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> LanguageModel:
    """Train on at most ``rows`` texts per language, each of at most ``chars`` characters.

    Rows without text or language teach nothing. Without any rows every text
    with letters is of the unknown language.
    """
    texts = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    texts = texts.where("text IS NOT NULL AND lang IS NOT NULL").where(F.char_length("text") <= chars)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    sample = texts.withColumn("place", place).where(F.col("place") <= rows).collect()
    return fit(sorted((r.text, r.lang) for r in sample))


class _Labeller:
    """Word scores of one model, with those of frequent words remembered."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.places: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)), dtype=np.float32)

    def score(self, words: list[str]) -> np.ndarray:
        if len(self.places) > _CACHED_WORDS:
            self.places, self.scores = {}, self.scores[:0]
        if new := list({w for w in words if w not in self.places}):
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
            parts = [emissions(new[i:i + 20_000], self.model.features) for i in range(0, len(new), 20_000)]
            self.scores = np.concatenate([self.scores, *parts])
        return self.scores[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]

    def label(self, texts: list[str | None]) -> list[tuple[str, float, list[float] | None]]:
        """Language, its share and all shares of each text."""
        found = [_WORD.findall(text.lower()) if text else [] for text in texts]
        found = [words if any(c.isalpha() for w in words[:1] or () for c in w) or any(map(str.isalpha, words)) else [] for words in found]
        sizes = np.array([len(words) for words in found], dtype=np.int64)
        if not sizes.sum() or not self.model.languages:
            return [(UNKNOWN, 0.0, None)] * len(texts)
        scores = self.score([w for words in found for w in words])
        ends = np.cumsum(sizes)
        starts = np.concatenate([np.arange(e - n, e, SEQUENCE_WORDS) for e, n in zip(ends, sizes, strict=True)])
        forward, backward, _ = forward_backward(scores, self.model.transitions, starts, np.diff(np.append(starts, ends[-1])))
        belief = forward * backward
        belief /= belief.sum(axis=1, keepdims=True)
        full = np.flatnonzero(sizes)
        shares = np.add.reduceat(belief, (ends - sizes)[full], axis=0) / sizes[full, None]
        out: list[tuple[str, float, list[float] | None]] = [(UNKNOWN, 0.0, None)] * len(texts)
        for i, share in zip(full, shares, strict=True):
            top = int(share.argmax())
            out[i] = (self.model.languages[top], min(1.0, float(share[top])), share.tolist())
        return out


def _identify(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = _Labeller(model)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows, start, size = [], 0, 0
            for i, text in enumerate(texts, 1):
                size += len(text or "")
                if size > _CHUNK_CHARS or i == len(texts):
                    rows += labeller.label(texts[start:i])
                    start, size = i, 0
            langs, scores, shares = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(shares, pa.list_(pa.float64()))],
                ["doc_id", "lang_pred", "score", "shares"],
            )

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, ``score`` and ``shares``.

    One row per input row. ``shares`` follows the order of the model's
    languages; ``score`` is the largest share. Texts that are null or hold no
    letters are ``und`` with score 0. A text of more than ``SEQUENCE_WORDS``
    words is labelled as several sequences.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_identify(model), "doc_id long, lang_pred string, score double, shares array<double>")
