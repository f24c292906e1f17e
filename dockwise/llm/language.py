"""Language of texts by a small bidirectional recurrent network over bytes.

Each byte of a text gets a probability for every language, from a gated
recurrent unit that read the bytes before it and one that read those after
it; a document's probabilities are their mean over all its bytes.  Texts are
read in windows of `WINDOW` bytes side by side, and both units start anew
with each window, in training and in use.

The network is trained by backpropagation through time on a bounded sample
of labelled documents.  A text that is null or has no letter is `und` with
score 0, and so is every text when nothing is labelled.  Repeated documents
get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.tables import documents

UNKNOWN = "und"
WINDOW = 64
UNITS = 8
# The training sample: documents per language, and windows of each.
SAMPLE_DOCUMENTS = 400
SAMPLE_WINDOWS = 6
_STEPS, _BATCH, _RATE = 260, 256, 0.02
_ROWS = 4096
_GROUP_BYTES = 4_000_000


class Direction:
    """A gated recurrent unit that reads windows in one direction.

    Arrays have a row per unit and a column per window, so that every
    operation runs along many windows at once.
    """

    def __init__(self, rng: np.random.Generator, units: int):
        self.units = units
        self.by_byte = rng.normal(0, 0.3, (3 * units, 256)).astype(np.float32)
        self.gates = rng.normal(0, 0.3, (2 * units, units)).astype(np.float32)
        self.new = rng.normal(0, 0.3, (units, units)).astype(np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.by_byte, self.gates, self.new]

    def read(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte; `steps` has the windows' bytes step by
        step.  `keep` gets what `learn` needs.

        Gates and new states use x / (1 + |x|) as their S-shaped function.
        """
        n = self.units
        state = np.zeros((n, steps.shape[1]), self.gates.dtype)
        states = np.empty((len(steps), *state.shape), state.dtype)
        for step, byte in enumerate(steps):
            given = self.by_byte.take(byte, 1)
            gate, new = given[:2 * n], given[2 * n:]
            gate += self.gates @ state
            gate /= np.abs(gate) + 1
            gate *= 0.5
            gate += 0.5
            update, reset = gate[:n], gate[n:]
            old = self.new @ state
            new += reset * old
            new /= np.abs(new) + 1
            if keep is not None:
                keep.append((state, update, reset, old, new))
            moved = state - new
            moved *= update
            state = np.add(moved, new, out=states[step])
        return states

    def learn(self, steps: np.ndarray, kept: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Slopes of the loss by each weight, from those by each state."""
        by_byte, gates, new_weights = (np.zeros_like(w) for w in self.weights())
        ahead = np.zeros_like(slopes[0])
        for step in range(len(steps) - 1, -1, -1):
            state, update, reset, old, new = kept[step]
            ahead = ahead + slopes[step]
            d_new = ahead * (1 - update) * (1 - np.abs(new)) ** 2
            d_old = d_new * reset
            d_gate = np.concatenate([ahead * (state - new), d_new * old])
            # gate = (1 + y) / 2, so |y| = |2 gate - 1|
            d_gate *= 0.5 * (1 - np.abs(2 * np.concatenate([update, reset]) - 1)) ** 2
            np.add.at(by_byte.T, steps[step], np.concatenate([d_gate, d_new]).T)
            gates += d_gate @ state.T
            new_weights += d_old @ state.T
            ahead = ahead * update + self.gates.T @ d_gate + self.new.T @ d_old
        return [by_byte, gates, new_weights]


class LanguageNetwork:
    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Direction(rng, units), Direction(rng, units)
        self.out = rng.normal(0, 0.1, (len(languages), 2 * units)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def weights(self) -> list[np.ndarray]:
        return [*self.forward.weights(), *self.backward.weights(), self.out, self.bias]

    def _label(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        n = before.shape[1]
        score = self.out[:, :n] @ before
        score += self.out[:, n:] @ after[::-1]
        score += self.bias
        score -= score.max(1, keepdims=True)
        np.exp(score, out=score)
        score /= score.sum(1, keepdims=True)
        return score

    def position_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """A probability per language for each byte: steps x languages x windows."""
        steps = np.ascontiguousarray(windows.T)
        return self._label(self.forward.read(steps), self.backward.read(steps[::-1]))

    def slopes(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all bytes, and its slope by each weight."""
        steps = np.ascontiguousarray(windows.T)
        kept: tuple[list, list] = ([], [])
        before, after = self.forward.read(steps, kept[0]), self.backward.read(steps[::-1], kept[1])
        error = self._label(before, after)
        own = np.arange(len(labels))
        loss = -float(np.log(error[:, labels, own] + 1e-9).mean())
        error[:, labels, own] -= 1
        error /= steps.size
        n = before.shape[1]
        out = np.concatenate([np.einsum("slr,snr->ln", error, before), np.einsum("slr,snr->ln", error, after[::-1])], 1)
        return loss, [*self.forward.learn(steps, kept[0], self.out[:, :n].T @ error),
                      *self.backward.learn(steps[::-1], kept[1], (self.out[:, n:].T @ error)[::-1]),
                      out, error.sum((0, 2))[:, None]]

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = _STEPS, seed: int = 7) -> None:
        """Adam over batches with equally many windows of each language."""
        rng = np.random.default_rng(seed)
        own = [np.nonzero(labels == i)[0] for i in range(len(self.languages))]
        mean, square = ([np.zeros_like(w) for w in self.weights()] for _ in range(2))
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(rows, -(-_BATCH // len(own))) for rows in own])
            slopes = self.slopes(windows[chosen], labels[chosen])[1]
            rate = _RATE * min(1, 2 * (1 - step / (steps + 1)))
            for weight, slope, m, s in zip(self.weights(), slopes, mean, square, strict=True):
                m += 0.1 * (slope - m)
                s += 0.01 * (slope * slope - s)
                weight -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)

    def document_probabilities(self, texts: list[str]) -> np.ndarray:
        """Mean over all bytes of each text, a row per text."""
        data = [text.encode() for text in texts]
        rows = [-(-len(d) // WINDOW) for d in data]
        windows = np.frombuffer(b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, rows, strict=True)),
                                np.uint8).reshape(-1, WINDOW)
        sums = np.empty((len(windows), len(self.languages)), np.float32)
        for at in range(0, len(windows), _ROWS):
            some = windows[at:at + _ROWS]
            sums[at:at + _ROWS] = np.einsum("slr,rs->rl", self.position_probabilities(some),
                                            (some > 0).astype(np.float32))
        pooled = np.add.reduceat(sums.astype(np.float64), np.cumsum([0, *rows[:-1]]), 0) if len(sums) else sums
        return pooled / np.maximum(pooled.sum(1, keepdims=True), 1e-9)


def training_windows(labelled: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> pd.DataFrame:
    """Windows of at most `per_language` documents of each language, picked by
    the hash of their ids and cut out where they are stored."""
    hashed = labelled.filter("lang is not null and length(text) > 0").withColumn("hash", F.xxhash64("doc_id"))
    picked = hashed.groupBy("lang", F.pmod("hash", F.lit(per_language))).agg(F.min("hash").alias("hash"))
    last = F.greatest(F.length("text") - WINDOW, F.lit(0))
    cut = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_WINDOWS - 1)), lambda i: F.substring(
        F.col("text"), 1 + (last * i / (SAMPLE_WINDOWS - 1)).cast("int"), F.lit(WINDOW)))
    windows = hashed.join(picked.select("lang", "hash"), ["lang", "hash"]).select("lang", F.explode(cut).alias("text"))
    return windows.toPandas().sort_values(["lang", "text"], ignore_index=True)


def train_network(labelled: DataFrame) -> LanguageNetwork | None:
    sample = training_windows(labelled)
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    windows = np.frombuffer(b"".join(t.encode()[:WINDOW].ljust(WINDOW, b" ") for t in sample["text"]), np.uint8)
    network = LanguageNetwork(languages)
    network.train(windows.reshape(-1, WINDOW), np.searchsorted(languages, sample["lang"]))
    return network


def predict_languages(docs: DataFrame, network: LanguageNetwork | None) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` (its probability) of every document."""
    def judge(texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, text in enumerate(texts) if network and text and any(map(str.isalpha, text))]
        while known:
            size = np.cumsum([len(texts[i]) for i in known])
            some = known[:max(1, int(np.searchsorted(size, _GROUP_BYTES)))]
            chance = network.document_probabilities([texts[i] for i in some])
            scores[some] = chance.max(1)
            for i, best in zip(some, chance.argmax(1), strict=True):
                names[i] = network.languages[best]
            known = known[len(some):]
        return names, np.clip(scores, 0, 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = judge(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every stored document, learned from three quarters of
    the labelled ones; `held_out` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = train_network(documents(spark, tables_dir, "doc_id", "text", "lang").filter(~held_out))
    predicted = predict_languages(documents(spark, tables_dir, "doc_id", "text"), network)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
