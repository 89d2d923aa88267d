"""Scoring document quality by co-training two classifiers on separate views.

One classifier sees the text's content (characters, words, how well it compresses), the other
the page's metadata (source, stated language and size, layout of lines).  Both start from the
labelled rows.  In each round either labels the unlabelled rows it is surest of, and the
other one learns from them.  In the end each view's scores are calibrated on labelled rows
kept aside, and a third small model combines them.  Fitting uses bounded samples; every
document is scored whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.texts import sampled_rows, use_small_batches

TABLE_SLOTS = 16
REPEATED_MARKS = re.compile(r"[^\w\s]{2,}")
PIECE_BYTES = 1 << 20


def content_view(text: str) -> list[float]:
    data = np.frombuffer(text.encode(), np.uint8)
    size = max(1, len(data))
    counts = np.bincount(data, minlength=256)
    words = text.split()
    packed = sum(len(zlib.compress(data[i : i + PIECE_BYTES], 1)) for i in range(0, len(data), PIECE_BYTES))
    number = max(1, len(words))
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    return [
        counts[65:91].sum() / max(1, letters),
        counts[48:58].sum() / size,
        letters / size,
        (counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()) / size,
        counts[124] / number,
        min(3.0, len(REPEATED_MARKS.findall(text)) / number),
        sum(map(str.isupper, words)) / number,
        len(set(words)) / number,
        min(30.0, len(text) / number) / 10,
        packed / size if len(data) > 200 else 0.5,
        float(sum(a == b for a, b in zip(words, words[1:], strict=False)) / number),
    ]


def metadata_view(source: str | None, lang: str | None, text: str) -> list[float]:
    lines = text.split("\n")
    slots = [0.0] * (2 * TABLE_SLOTS)
    for at, name in ((0, source), (TABLE_SLOTS, lang)):
        slots[at + (zlib.crc32(name.encode()) % (TABLE_SLOTS - 1) + 1 if name else 0)] = 1.0
    mean = len(text) / len(lines)
    return [
        *slots,
        np.log1p(len(text)) / 5,
        np.log1p(len(lines)) / 3,
        np.log1p(mean) / 5,
        1 - len(set(lines)) / len(lines),
        np.log1p(max(map(len, lines))) / 5,
    ]


@dataclass
class Logistic:
    """A logistic regression on standardized features and, if asked for, their squares."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    squares: bool

    @staticmethod
    def _expanded(rows: np.ndarray, squares: bool) -> np.ndarray:
        return np.c_[rows, np.minimum(rows**2, 9) if squares else rows[:, :0], np.ones(len(rows))]

    @classmethod
    def fit(cls, rows: np.ndarray, wanted: np.ndarray, squares: bool = True, penalty: float = 1.0, steps: int = 25) -> Logistic:
        """Newton's method; both classes weigh the same."""
        center, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        x = cls._expanded(np.clip((rows - center) / spread, -6, 6), squares)
        share = wanted.mean()
        each = np.where(wanted > 0, 0.5 / max(share, 1e-6), 0.5 / max(1 - share, 1e-6))
        weights = np.zeros(x.shape[1])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (each * (p - wanted)) + penalty * weights
            curve = (x * (each * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + penalty * np.eye(len(weights))
            weights = weights - np.linalg.solve(curve, slope)
        return cls(center, spread, weights, squares)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log odds."""
        return np.clip(self._expanded(np.clip((rows - self.center) / self.spread, -6, 6), self.squares) @ self.weights, -30, 30)


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


@dataclass
class CoTrained:
    content: Logistic
    metadata: Logistic
    calibration: tuple[Logistic, Logistic]
    combined: Logistic

    def score(self, content: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(quality, content's quality, metadata's quality), each from 0 to 1."""
        views = [c.score(m.score(v)[:, None]) for c, m, v in zip(self.calibration, (self.content, self.metadata), (content, metadata), strict=True)]
        return _probability(self.combined.score(np.stack(views, axis=1))), _probability(views[0]), _probability(views[1])


def co_train(
    views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, pool: tuple[np.ndarray, np.ndarray], rounds: int = 4, sure: float = 0.95, each_round: float = 0.05
) -> CoTrained:
    """Fit both views; ``pool`` holds the unlabelled rows.  Every fourth labelled row is kept for calibration."""
    aside = np.arange(len(labels)) % 4 == 3
    known = [(v[~aside], labels[~aside].astype(float)) for v in views]
    models = [Logistic.fit(*k) for k in known]
    free = np.ones(len(pool[0]), bool)
    for _ in range(rounds if len(free) else 0):
        taught = []
        for teacher in (0, 1):
            odds = models[teacher].score(pool[teacher])
            p = np.where(free, _probability(odds), 0.5)
            most = max(1, int(each_round * len(free)))
            good, bad = np.argsort(-p, kind="stable")[:most], np.argsort(p, kind="stable")[:most]
            chosen = np.r_[good[p[good] >= sure], bad[p[bad] <= 1 - sure]]
            taught.append((chosen, (p[chosen] > 0.5).astype(float)))
        for teacher, (chosen, given) in enumerate(taught):
            pupil = 1 - teacher
            known[pupil] = np.r_[known[pupil][0], pool[pupil][chosen]], np.r_[known[pupil][1], given]
            free[chosen] = False
        models = [Logistic.fit(*k) for k in known]
    odds = [m.score(v[aside]) for m, v in zip(models, views, strict=True)]
    calibration = tuple(Logistic.fit(o[:, None], labels[aside].astype(float), squares=False, penalty=0.1) for o in odds)
    calibrated = np.stack([c.score(o[:, None]) for c, o in zip(calibration, odds, strict=True)], axis=1)
    return CoTrained(*models, calibration, Logistic.fit(calibrated, labels[aside].astype(float), squares=False, penalty=0.1))


def _views(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    texts = [t or "" for t in batch["text"]]
    metadata = [metadata_view(s, g, t) for s, g, t in zip(batch["source"], batch["lang"], texts, strict=True)]
    return np.array([content_view(t) for t in texts]), np.array(metadata)


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("string"), "text", "source", "lang")


def fit_quality(docs: DataFrame, labels: DataFrame, about_rows: int = 4_000) -> CoTrained | None:
    """Fit on about ``about_rows`` labelled and as many unlabelled rows, chosen by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad); null labels and ids are left out.  None
    with fewer than four labelled rows of either kind.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                content, metadata = _views(batch)
                yield pd.DataFrame({"quality": batch["quality"], "content": list(content), "metadata": list(metadata)})

    labelled = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double"))
    others = docs.where("doc_id is not null").select("doc_id").join(labelled.select("doc_id"), "doc_id", "left_anti")
    sample = sampled_rows(labelled, about_rows, seed=2).union(
        sampled_rows(others, about_rows, seed=3).withColumn("quality", F.lit(None).cast("double"))
    )
    rows = docs.join(F.broadcast(sample), "doc_id")  # about twice about_rows ids
    schema = "quality double, content array<double>, metadata array<double>"
    found = rows.select(F.col("doc_id").cast("string"), "text", "source", "lang", "quality").mapInPandas(extract, schema).toPandas()
    found = found.iloc[np.lexsort((found["content"].map(tuple).map(hash), found["quality"].fillna(2)))]
    views = lambda part: tuple(np.array(part[v].tolist()).reshape(len(part), -1) for v in ("content", "metadata"))
    known = found[found["quality"].notna()]
    # Sorted by label, then dealt out in turn, so that both kinds are in the part kept aside.
    if known["quality"].value_counts().reindex([0.0, 1.0]).fillna(0).min() < 4:
        return None
    return co_train(views(known), known["quality"].to_numpy(), views(found[found["quality"].isna()]))


def score_quality(docs: DataFrame, model: CoTrained | None, threshold: float = 0.5) -> DataFrame:
    """(doc_id, quality, keep, content_quality, metadata_quality) for every row of ``docs``.

    A null text is empty.  Without a model nothing is known against a document: scores are
    null and it is kept.
    """

    use_small_batches(docs.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = model.score(*_views(batch)) if model else [np.full(len(batch), np.nan)] * 3
                yield pd.DataFrame(dict(zip(("quality", "content_quality", "metadata_quality"), found, strict=True)) | {"doc_id": batch["doc_id"]})

    scores = ("quality", "content_quality", "metadata_quality")
    scored = _columns(docs).mapInPandas(score, "doc_id string, quality double, content_quality double, metadata_quality double")
    scored = scored.select(F.col("doc_id").cast("long"), *[F.nanvl(s, F.lit(None).cast("double")).alias(s) for s in scores])
    return scored.select("doc_id", "quality", F.coalesce(F.col("quality") >= threshold, F.lit(True)).alias("keep"), *scores[1:])
