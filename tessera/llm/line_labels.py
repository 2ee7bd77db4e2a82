"""Document quality from line labels: a linear-chain conditional random field marks each line.

Every line is content or boilerplate. The field scores a line by its features and by the label
of the line before it; Viterbi decoding finds the best labels of a whole document, and the share
of words in content lines decides whether the document stays. Fixed word-count and repetition
rules come first.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"
SEPARATORS = " \t\n\v\f\r"
DIGITS = re.compile(r"[0-9]")

VERDICT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("base_failed", T.BooleanType()),
    T.StructField("content_share", T.DoubleType()), T.StructField("kept", T.BooleanType())])


class LineModel(NamedTuple):
    """Weights of the content label (boilerplate scores 0) and scores of moves [from, to]."""

    weights: np.ndarray
    moves: np.ndarray


def line_features(lines: list[str]) -> np.ndarray:
    """One row per line: a constant and shares of symbols, separators, capitals, exclamation and so on."""
    seen: set[str] = set()
    rows = []
    for line in lines:
        words = line.split()
        n = max(len(words), 1)
        symbols = sum(map(line.count, SYMBOLS))
        rows.append((1.0, min(symbols / n, 1.0), min(line.count("|") / n, 1.0), sum(map(str.isupper, words)) / n,
                     min(line.count("!") / n, 1.0), min(len(DIGITS.findall(line)) / (len(line) + 1), 1.0),
                     float(len(words) < 4), min(len(line) / n, 20.0) / 20.0,
                     float(line in seen), float(line.rstrip().endswith((".", "?", "!", ":")))))
        seen.add(line)
    return np.array(rows)


def content_lines(model: LineModel, lines: list[str]) -> list[bool]:
    """Viterbi decoding: the most probable labels of all lines together; true is content."""
    if not lines:
        return []
    (stay_out, enter), (leave, stay_in) = model.moves.tolist()
    scores = (line_features(lines) @ model.weights).tolist()
    out, inside, back = 0.0, scores[0], []
    for score in scores[1:]:
        back.append((out + stay_out <= inside + leave, out + enter <= inside + stay_in))
        out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in) + score
    labels = [inside >= out]
    for from_inside in reversed(back):
        labels.append(from_inside[labels[-1]])
    return labels[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit_lines(documents: list[tuple[list[str], bool]]) -> LineModel:
    """A field of lines, learned from labels of whole documents.

    At first each document's label stands for each of its lines, taken alone. The weights that this gives tell the
    lines apart: a menu in a good text looks like the menus of poor ones. These labels then train the field. Because
    most labelled texts are all content or all boilerplate, each text of content also counts with one line of
    boilerplate in its middle; otherwise the field would learn that labels never change.
    """
    alone = fit_field([(line_features([line]), np.array([int(good)])) for lines, good in documents for line in lines if line.strip(SEPARATORS)])
    rows = [line_features(lines) for lines, _ in documents]
    labelled = [(x, (x @ alone.weights >= 0).astype(int)) for x in rows]
    boilerplate = [line for x, y in labelled for line in x[y == 0]]
    content = [(x, y) for x, y in labelled if y.all()] if boilerplate else []
    mixed = [(np.insert(x, len(x) // 2, boilerplate[k % len(boilerplate)], axis=0), np.insert(y, len(y) // 2, 0)) for k, (x, y) in enumerate(content)]
    return fit_field(labelled + mixed)


def fit_field(documents: list[tuple[np.ndarray, np.ndarray]], piece: int = 16, steps: int = 200, rate: float = 0.15,
              ridge: float = 1e-4) -> LineModel:
    """Maximum-likelihood weights by forward-backward gradients (Adam steps).

    A document is the features of its lines and a label for each, 1 for content; longer ones are cut into pieces of
    ``piece`` lines. Without documents every weight is 0, which labels every line content.
    """
    parts = [(x[k:k + piece], y[k:k + piece]) for x, y in documents for k in range(0, len(x), piece)]
    n_features = line_features(["x"]).shape[1]
    theta = np.zeros(n_features + 4)
    if not parts:
        return LineModel(theta[:-4], theta[-4:].reshape(2, 2))
    n, longest = len(parts), max(len(x) for x, _ in parts)
    x, mask = np.zeros((n, longest, n_features)), np.zeros((n, longest), dtype=bool)
    for i, (rows, _) in enumerate(parts):
        x[i, :len(rows)], mask[i, :len(rows)] = rows, True
    y = np.zeros((n, longest), dtype=int)
    for i, (_, labels) in enumerate(parts):
        y[i, :len(labels)] = labels
    moved = mask[:, 1:].sum()
    truth = np.zeros((2, 2))
    np.add.at(truth, (y[:, :-1][mask[:, 1:]], y[:, 1:][mask[:, 1:]]), 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        moves = theta[-4:].reshape(2, 2)
        score = np.stack([np.zeros((n, longest)), x @ theta[:-4]], axis=2)
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            new = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + score[:, t]
            ahead[:, t] = np.where(mask[:, t, None], new, ahead[:, t - 1])
        for t in range(longest - 1, 0, -1):
            new = _log_sum(moves + (score[:, t] + behind[:, t])[:, None, :], 2)
            behind[:, t - 1] = np.where(mask[:, t, None], new, 0.0)
        total = _log_sum(ahead[:, -1], 1)
        inside = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * mask
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (score[:, 1:] + behind[:, 1:])[:, :, None, :]
                       - total[:, None, None, None]) * mask[:, 1:, None, None]
        slope = np.concatenate([np.einsum("nt,ntf->f", y * mask - inside, x) / mask.sum(),
                                (truth - pairs.sum(axis=(0, 1))).ravel() / max(moved, 1)]) - ridge * theta
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        theta = theta + rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return LineModel(theta[:-4], theta[-4:].reshape(2, 2))


def fit_line_model(docs: DataFrame, labels: DataFrame, limit: int = 2000) -> LineModel:
    """Fit on at most ``limit`` labelled documents (``doc_id``, ``quality`` 1 or 0), chosen by hashed id.

    The chosen ids are few, so they are sent to the scan of ``docs`` and no text is shuffled.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id").select("text", "quality").limit(limit).collect())
    return fit_lines([(row.text.split("\n"), row.quality == 1) for row in rows])


def judge_text(text: str | None, model: LineModel, min_content: float = 0.5) -> tuple:
    """The fields of ``VERDICT`` for one whole text; null counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), -1
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 2 - max(covered, i - 1)
                covered = i + 2
    lines = text.split("\n")
    sizes = [len(line.split()) for line in lines]
    full = [line for line in lines if line.strip(SEPARATORS)]
    share = sum(n for n, content in zip(sizes, content_lines(model, lines)) if content) / max(sum(sizes), 1)
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (len(words), len(text) - sum(map(text.count, SEPARATORS)), sum(map(text.count, SYMBOLS)),
            len(full) - len(set(full)), repeated, failed, share, not failed and share >= min_content)


def judge_lines(docs: DataFrame, model: LineModel, output: str = "verdict") -> DataFrame:
    """Add one struct column (see ``VERDICT``) with the counts and the decision for each document.

    Null and empty texts have no words and are not kept; repeated rows are judged alike; other
    columns pass through untouched.
    """
    @F.pandas_udf(VERDICT)
    def verdict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge_text(text, model) for text in texts], columns=VERDICT.names)

    return docs.withColumn(output, verdict(F.col("text")))


def keep_good_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """Only the documents that the verdict keeps, with their own columns.

    Null and empty texts go; rows that repeat stay or go together.
    """
    columns = docs.columns
    name = "verdict_" + "_".join(columns)
    return judge_lines(docs, model, name).where(F.col(name)["kept"]).select(*[docs[c] for c in columns])
