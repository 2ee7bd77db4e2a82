"""Language identification with interpolated Kneser-Ney models of characters.

Every language gets a model of four-character windows, counted over all labelled texts. A text belongs to
the language whose model needs the fewest nats per character for it.

Text is folded first: letters in lower case, any run of other characters is one space. A character fills 16
bits, so a window of four is one 64-bit number: its own, collision-free hash. All models share one sorted
array of these numbers for each window length, with a column of log probabilities for each language. A window
found there costs one binary search for all languages; an unknown one backs off to the next shorter window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import free_name
from tessera.session import ensure_checkpoint_dir

ORDER = 4
SPACE = ord(" ")
PIECE = 1 << 20


@cache
def folding() -> np.ndarray:
    """The 16-bit symbol of every code point: the lower-case letter, or a space.

    Letters beyond the first 65,536 code points share the 6,400 symbols of the private-use area.
    """
    symbols = np.full(0x110000, SPACE, dtype=np.uint64)
    for code in range(0x110000):
        if chr(code).isalpha():
            lower = ord(chr(code).lower()[0])
            symbols[code] = lower if lower < 0x10000 else 0xE000 + lower % 6400
    return symbols


def windows(text: str | None) -> Iterator[np.ndarray]:
    """Every character of the folded text with the three before it, as 64-bit numbers, in pieces of a million.

    Three spaces stand before the text. A text without letters has no windows.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    symbols = folding()[codes]
    spaces = symbols == SPACE
    symbols = symbols[~(spaces & np.concatenate([[True], spaces[:-1]]))]
    if not len(symbols):
        return
    symbols = np.concatenate([np.full(ORDER - 1, SPACE, dtype=np.uint64), symbols])
    for start in range(0, len(symbols) - ORDER + 1, PIECE):
        part = symbols[start:start + PIECE + ORDER - 1]
        n = len(part) - ORDER + 1
        yield part[:n] << np.uint64(48) | part[1:n + 1] << np.uint64(32) | part[2:n + 2] << np.uint64(16) | part[3:]


def gathered(texts: pd.Series) -> Iterator[np.ndarray]:
    """The windows of many texts, a million or so at a time."""
    held, size = [], 0
    for text in texts:
        for piece in windows(text):
            held.append(piece)
            size += len(piece)
            if size >= PIECE:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def count_windows(docs: DataFrame, cells: int) -> pd.DataFrame:
    """``lang``, ``gram`` and ``n``: how often each window occurs in the texts of each language, over all texts.

    The result has at most ``cells`` rows times languages. Where there are more, those that are rarest in their
    language are left out, by whole powers of two of their share.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in batch.to_pandas().groupby("lang")["text"]:
                for grams in gathered(texts):
                    grams, n = np.unique(grams, return_counts=True)
                    yield pa.record_batch([pa.array([lang] * len(n), pa.string()), grams.view(np.int64), n], names=["lang", "gram", "n"])

    counts = (docs.select("lang", "text").where("lang is not null and text is not null")
              .mapInArrow(scan, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint())
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    ranked = counts.join(totals, "lang").withColumn("level", F.ceil(-F.log2(F.col("n") / F.col("total"))))
    levels = ranked.groupBy("level").agg(F.count(F.lit(1)).alias("n")).orderBy("level").collect()
    room, last = cells // max(totals.count(), 1), -1
    for level, n in levels:
        room -= n
        if room < 0:
            break
        last = level
    return ranked.where(F.col("level") <= last).select("lang", "gram", "n").toPandas()


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class LanguageModels:
    """Log probabilities of windows and log back-off weights of contexts, by window length from 1 to 4."""

    langs: list[str]
    grams: list[np.ndarray]
    log_probs: list[np.ndarray]
    contexts: list[np.ndarray]
    log_backoffs: list[np.ndarray]
    log_uniform: float
    sharpness: float = 1.0
    usual: np.ndarray | None = None
    limit: np.ndarray | None = None

    def log_prob(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each window's last character after the others: one row a window, one column a language."""
        if not order:
            return np.full((len(grams), len(self.langs)), self.log_uniform, dtype=np.float32)
        at, known = find(self.grams[order - 1], grams)
        out = self.log_probs[order - 1][at]
        rest = np.flatnonzero(~known)
        if len(rest):
            at, seen = find(self.contexts[order - 1], grams[rest] >> np.uint64(16))
            shorter = grams[rest] & np.uint64((1 << 16 * (order - 1)) - 1)
            out[rest] = np.where(seen[:, None], self.log_backoffs[order - 1][at], 0) + self.log_prob(shorter, order - 1)
        return out

    def entropies(self, text: str | None) -> tuple[np.ndarray, int]:
        """Nats per character under each language's model, and the number of characters."""
        total, n = np.zeros(len(self.langs)), 0
        for grams in windows(text):
            total -= self.log_prob(grams).sum(axis=0, dtype=np.float64)
            n += len(grams)
        return total / max(n, 1), n

    def excess(self, entropy: np.ndarray, n: np.ndarray, lang: np.ndarray) -> np.ndarray:
        """How much more than usual texts need; short texts vary more."""
        return (entropy - self.usual[lang]) * np.sqrt(np.minimum(n, 200))

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """The language, the calibrated probability that it is right, and whether the text is unlike that language."""
        entropy, n = self.entropies(text)
        if not n:
            return "und", 0.0, True
        best = int(entropy.argmin())
        weights = np.exp((entropy[best] - entropy) * np.sqrt(n) * self.sharpness)
        return self.langs[best], float(1 / weights.sum()), bool(self.excess(entropy[best], n, best) > self.limit[best])


def estimate(counts: pd.DataFrame) -> LanguageModels:
    """Interpolated Kneser-Ney models from the counts of four-character windows.

    Shorter windows count by the number of different characters seen before them. One discount for each length and
    language comes from the numbers of windows seen once and twice.
    """
    langs = sorted(counts["lang"].unique())
    tables = [(part["gram"].to_numpy().view(np.uint64), part["n"].to_numpy()) for _, part in counts.groupby("lang")]
    levels = []
    for order in range(ORDER, 0, -1):
        levels.insert(0, tables)
        mask = np.uint64((1 << 16 * (order - 1)) - 1)
        tables = [np.unique(grams & mask, return_counts=True) for grams, _ in tables]
    symbols = len(np.unique(np.concatenate([grams for grams, _ in levels[0]]))) + 1
    model = LanguageModels(langs, [], [], [], [], -float(np.log(symbols)))
    for order, tables in enumerate(levels, 1):
        all_grams = np.unique(np.concatenate([grams for grams, _ in tables]))
        all_contexts = np.unique(all_grams >> np.uint64(16))
        place = np.searchsorted(all_contexts, all_grams >> np.uint64(16))
        shares, backoffs = np.zeros((len(all_grams), len(langs))), np.ones((len(all_contexts), len(langs)))
        for column, (grams, n) in enumerate(tables):
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            of = np.searchsorted(all_contexts, grams >> np.uint64(16))
            total = np.bincount(of, weights=n, minlength=len(all_contexts))
            seen = total > 0
            shares[np.searchsorted(all_grams, grams), column] = (n - discount) / total[of]
            backoffs[seen, column] = discount * np.bincount(of, minlength=len(all_contexts))[seen] / total[seen]
        shorter = np.exp(model.log_prob(all_grams & np.uint64((1 << 16 * (order - 1)) - 1), order - 1).astype(np.float64))
        log_probs = np.log(shares + backoffs[place] * shorter)
        model = replace(model, grams=[*model.grams, all_grams], log_probs=[*model.log_probs, log_probs.astype(np.float32)],
                        contexts=[*model.contexts, all_contexts], log_backoffs=[*model.log_backoffs, np.log(backoffs).astype(np.float32)])
    return model


def fit_languages(docs: DataFrame, cells: int = 1 << 23, reject: float = 0.005) -> LanguageModels | None:
    """Models of all languages in ``lang``, from every ``text`` that has one; none if there is no such text.

    ``cells`` bounds the size of the models. All these texts also calibrate the probabilities and the limit above which a
    text is unlike its language, set so that a share of ``reject`` of them is over it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_windows(docs, cells)
    if not len(counts):
        return None
    model = estimate(counts)
    choices = np.geomspace(0.01, 100, 81)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.entropies(text) for text in batch["text"]]
            yield pd.DataFrame({"own": np.searchsorted(model.langs, batch["lang"]), "n": [n for _, n in found], "entropy": [e for e, _ in found]})

    def losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                entropy = np.stack(batch["entropy"])
                mine = entropy[np.arange(len(batch)), batch["own"]]
                behind = (mine[:, None] - entropy) * np.sqrt(batch["n"].to_numpy())[:, None]
                yield pd.DataFrame({"choice": range(len(choices)),
                                    "loss": [np.logaddexp.reduce(np.minimum(behind * x, 50), axis=1).sum() for x in choices]})

    measured = (docs.where(F.col("lang").isin(model.langs) & F.col("text").isNotNull()).select("lang", "text")
                .mapInPandas(measure, "own int, n bigint, entropy array<double>").where("n > 0").checkpoint())
    loss = measured.mapInPandas(losses, "choice int, loss double").groupBy("choice").agg(F.sum("loss").alias("loss"))
    sharpness = choices[loss.orderBy("loss", "choice").first()["choice"]]
    mine = F.col("entropy")[F.col("own")]
    # Between two values in the middle, or around the limit, the result lies between them, too.
    halves = measured.groupBy("own").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(mine, [0.5, 0.5 + 1e-9], 10_000).alias("middle")).collect()
    medians = {r["own"]: np.mean(r["middle"]) for r in halves}
    usual = np.array([medians.get(k, np.median(list(medians.values()))) for k in range(len(model.langs))])
    model = replace(model, sharpness=float(sharpness), usual=usual)
    excess = (mine - F.array(*map(F.lit, usual.tolist()))[F.col("own")]) * F.sqrt(F.least("n", F.lit(200)))
    total = sum(r["n"] for r in halves)
    below, part = divmod((1 - reject) * (total - 1), 1)
    low, high = measured.agg(F.percentile_approx(excess, [(below + 0.5) / total, min((below + 1.5) / total, 1.0)], 10_000)).first()[0]
    limit = low + part * (high - low)
    return replace(model, limit=np.full(len(usual), limit))


def identify_languages(docs: DataFrame, model: LanguageModels | None) -> DataFrame:
    """``docs`` with a struct ``language`` of ``lang``, ``score`` and ``rejected``, or the first free name after it.

    ``score`` is the probability that the language is right. ``rejected`` marks texts unlike any text of the language.
    A null text, one without letters, and every text without a model is ``und`` with score 0. Repeated rows are judged alike.
    """
    @F.pandas_udf("lang string, score double, rejected boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        found = [("und", 0.0, True) if model is None else model.judge(text) for text in texts]
        return pd.DataFrame(found, columns=["lang", "score", "rejected"])

    return docs.withColumn(free_name(docs, "language"), judge("text"))
