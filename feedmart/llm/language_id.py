"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are read as windows of ``WINDOW`` UTF-8 bytes.  One network reads each window forwards
and one backwards; together they give every byte position probabilities of the languages,
and a document's are the mean over all its positions.  The network is trained in numpy by
backpropagation through time on a bounded sample of labelled rows, and every text is then
scored whole in Spark tasks.  Arrays have features first, then the windows of a batch.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.texts import text_slices, use_small_batches
from feedmart.session import checkpoint_root

WINDOW = 64
UNITS = 8
BATCH_WINDOWS = 2_048
LETTER = re.compile(r"[^\W\d_]")
UNDETERMINED = "und"
MOST_BROADCAST = 100_000  # languages


def _cell(inputs: np.ndarray, state: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One step of the gated unit: (new state, gates, candidate, recurrent part of the candidate)."""
    units = state.shape[0]
    heard = recurrent @ state
    gates = inputs[: 2 * units] + heard[: 2 * units]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5  # the logistic function
    candidate = gates[units:] * heard[2 * units :]
    candidate += inputs[2 * units :]
    np.tanh(candidate, out=candidate)
    new = state - candidate
    new *= gates[:units]
    new += candidate
    return new, gates, candidate, heard[2 * units :]


@dataclass
class ByteNetwork:
    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        weights = {"out": draw(len(languages), 2 * UNITS, scale=0.3), "bias": np.zeros((len(languages), 1), np.float32)}
        for way in ("ahead", "back"):
            weights[f"{way}_in"] = draw(3 * UNITS, 256, scale=0.5)
            weights[f"{way}_rec"] = draw(3 * UNITS, UNITS, scale=UNITS**-0.5)
        return cls(languages, weights)

    def states(self, data: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (position, unit, window) of ``data`` (position, window) read one way."""
        steps = range(len(data)) if way == "ahead" else reversed(range(len(data)))
        table, recurrent = self.weights[f"{way}_in"], self.weights[f"{way}_rec"]
        out = np.empty((len(data), UNITS, data.shape[1]), np.float32)
        state = np.zeros((UNITS, data.shape[1]), np.float32)
        for t in steps:
            before = state
            state, *rest = _cell(table.take(data[t], axis=1), before, recurrent)
            out[t] = state
            if keep is not None:
                keep.append((t, before, *rest))
        return out

    def probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """(position, language, window)"""
        scores = self.weights["out"][:, :UNITS] @ ahead + self.weights["out"][:, UNITS:] @ back + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, wanted: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross entropy over all real positions."""
        kept: dict[str, list] = {"ahead": [], "back": []}
        states = {way: self.states(data, way, kept[way]) for way in kept}
        error = self.probabilities(states["ahead"], states["back"])
        error[:, wanted, np.arange(data.shape[1])] -= 1
        error *= real[:, None, :] / max(1, real.sum())
        both = np.concatenate([states["ahead"], states["back"]], axis=1)
        found = {"out": np.einsum("tkb,thb->kh", error, both, optimize=True), "bias": error.sum(axis=(0, 2))[:, None]}
        to_states = np.einsum("kh,tkb->thb", self.weights["out"], error, optimize=True)
        for way, part in (("ahead", slice(0, UNITS)), ("back", slice(UNITS, None))):
            recurrent = self.weights[f"{way}_rec"]
            later = np.zeros((UNITS, data.shape[1]), np.float32)
            into_rec = np.zeros_like(recurrent)
            into_in = np.empty((len(data), 3 * UNITS, data.shape[1]), np.float32)
            for t, before, gates, candidate, heard in reversed(kept[way]):
                error_here = to_states[t, part] + later
                update, reset = gates[:UNITS], gates[UNITS:]
                to_candidate = error_here * (1 - update) * (1 - candidate**2)
                to_update = error_here * (before - candidate) * update * (1 - update)
                to_reset = to_candidate * heard * reset * (1 - reset)
                through = np.concatenate([to_update, to_reset, to_candidate * reset])
                into_in[t] = np.concatenate([to_update, to_reset, to_candidate])
                into_rec += through @ before.T
                later = error_here * update + recurrent.T @ through
            found[f"{way}_rec"] = into_rec
            flat = data.ravel()
            rows = into_in.transpose(1, 0, 2).reshape(3 * UNITS, -1)
            found[f"{way}_in"] = np.stack([np.bincount(flat, weights=r, minlength=256) for r in rows])
        return found

    def score_texts(self, texts: list[str]) -> np.ndarray:
        """(text, language) mean probabilities over all byte positions; zeros for empty texts."""
        data, real, owner = windows([t.encode() for t in texts])
        sums = np.zeros((len(texts), len(self.languages)))
        for at in range(0, data.shape[1], BATCH_WINDOWS):
            part = slice(at, at + BATCH_WINDOWS)
            found = self.probabilities(self.states(data[:, part], "ahead"), self.states(data[:, part], "back"))
            np.add.at(sums, owner[part], np.einsum("tkb,tb->bk", found, real[:, part], optimize=True))
        return sums / np.maximum(np.bincount(owner, weights=real.sum(axis=0), minlength=len(texts)), 1)[:, None]


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes (position, window), which of them are real, and each window's text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    padded = b"".join(t + bytes(-len(t) % WINDOW) for t in texts)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = lengths[owner] - first * WINDOW
    data = np.ascontiguousarray(np.frombuffer(padded, np.uint8).reshape(-1, WINDOW).T)
    return data, (np.arange(WINDOW)[:, None] < left).astype(np.float32), owner


def train(texts: list[str], languages: list[str], steps: int = 400, seed: int = 5) -> ByteNetwork:
    """A network fitted to texts with known languages by Adam; the same rows give the same network."""
    rng, names = np.random.default_rng(seed), sorted(set(languages))
    network = ByteNetwork.fresh(names, rng)
    data, real, owner = windows([t.encode() for t in texts])
    labels = np.array([names.index(x) for x in languages], np.int64)[owner]
    by_language = [np.flatnonzero(labels == k) for k in range(len(names))]
    by_language = [x for x in by_language if len(x)]
    mean, spread = ({k: np.zeros(w.shape) for k, w in network.weights.items()} for _ in range(2))
    for step in range(1, steps + 1 if by_language else 1):
        chosen = np.concatenate([rng.choice(x, 256 // len(by_language) + 1) for x in by_language])
        for k, g in network.gradients(data[:, chosen], labels[chosen], real[:, chosen]).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.99 * spread[k] + 0.01 * g**2
            rate = 0.02 * (1 - step / (steps + 1))
            change = rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
            network.weights[k] = (network.weights[k] - change).astype(np.float32)
    return network


def training_sample(docs: DataFrame, rows_each: int = 500, excerpt_chars: int = 256) -> tuple[list[str], list[str]]:
    """Excerpts and languages of about ``rows_each`` labelled rows of each language (all, if there are fewer), chosen by a hash of their id."""
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.char_length("text") - excerpt_chars, F.lit(1))) + 1
    excerpt = F.substring("text", start.cast("int"), F.lit(excerpt_chars)).alias("text")
    labelled = docs.where("lang is not null and text != ''").select("doc_id", "text", "lang")
    checkpoint_root(docs.sparkSession)
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    counts = F.broadcast(counts) if counts.count() <= MOST_BROADCAST else counts
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("rows")) < rows_each
    rows = labelled.join(counts, "lang").where((F.col("rows") <= rows_each) | chosen).select(excerpt, "lang").collect()
    rows = sorted((r["text"], r["lang"]) for r in rows)
    return [text for text, _ in rows], [lang for _, lang in rows]


def language_of(text: Column, network: ByteNetwork) -> Column:
    """A struct of ``lang_pred`` and ``score``: the likeliest language and its mean probability.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if the
    network knows no language.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, found = np.array([*network.languages, UNDETERMINED], dtype=object), []
        for _, part in text_slices([pd.DataFrame({"doc_id": texts.index, "text": texts})]):
            lettered = np.array([LETTER.search(t) is not None for t in part]) & bool(network.languages)
            scores = network.score_texts(part) if network.languages else np.zeros((len(part), 1))
            best = np.where(lettered, scores.argmax(axis=1), len(names) - 1)
            found.append(pd.DataFrame({"lang_pred": names[best], "score": np.where(lettered, np.clip(scores.max(axis=1), 0, 1), 0.0)}))
        return pd.concat(found) if found else pd.DataFrame({"lang_pred": [], "score": []})

    return predict.asNondeterministic()(text)  # else Spark may compute it once for each use


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; only the text has an influence."""
    use_small_batches(docs.sparkSession)
    return docs.select("doc_id", language_of(F.col("text"), network).alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, network: ByteNetwork, least_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose language the network can tell; it fills in ``lang`` where that is null.

    If the network knows no language, all texts with a letter stay as they are.
    """
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    use_small_batches(docs.sparkSession)
    found = docs.withColumn("__found", language_of(F.col("text"), network)).where(F.col("__found.score") >= least_score)
    return found.withColumn("lang", F.coalesce("lang", F.col("__found.lang_pred"))).drop("__found")
