"""Licence notices in documents: exact phrases, and short notices with a few typing errors.

A notice that may hold k errors is split into k + 1 pieces; with at most k errors one piece at
least is intact (pigeonhole). Plain substring search for the pieces finds the places worth a look,
and the ``regex`` library's bounded-error matching confirms the notice there and gives its span.
"""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Phrases that count as they stand, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Short notices that are also recognised with errors.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license version 2": "apache-2",
    "under the apache license version 2": "apache-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "all rights reserved": "all-rights-reserved",
}

#: Lower-cases A to Z and turns every ASCII byte that is no letter or digit into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("notices", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()),
        T.StructField("end_word", T.LongType()), T.StructField("errors", T.LongType())])))])


class Notice(NamedTuple):
    text: str
    label: str
    errors: int
    seeds: list[tuple[int, str]]
    pattern: regex.Pattern


def prepare(notices: dict[str, str], error_share: float = 0.08) -> list[Notice]:
    """Split every notice into one more piece than the errors it may hold."""
    found = []
    for text, label in notices.items():
        k = max(1, int(len(text) * error_share))
        cuts = [len(text) * i // (k + 1) for i in range(k + 2)]
        seeds = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]
        found.append(Notice(text, label, k, seeds, regex.compile(f"(?e)(?:{regex.escape(text)}){{e<={k}}}")))
    return found


def places(text: str, piece: str) -> list[int]:
    found, at = [], text.find(piece)
    while at >= 0:
        found.append(at)
        at = text.find(piece, at + 1)
    return found


def fuzzy_matches(text: str, notice: Notice) -> list[tuple[int, int, int]]:
    """(start, end, errors) of the notice in ``text``; overlapping candidate places are searched once."""
    k, size, zones = notice.errors, len(notice.text), []
    for start, end in sorted((at - offset - k, at - offset + size + k)
                             for offset, seed in notice.seeds for at in places(text, seed)):
        if zones and start <= zones[-1][1]:
            zones[-1][1] = max(zones[-1][1], end)
        else:
            zones.append([max(start, 0), end])
    return [(*m.span(), sum(m.fuzzy_counts)) for a, b in zones for m in notice.pattern.finditer(text, a, min(b, len(text)))]


def search_text(text: str | None, phrases: dict[str, str], notices: list[Notice]) -> tuple:
    """The fields of ``RESULT`` for one whole text; null counts as empty."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split(b" ")
    words = [w for w in words if w]
    line = " " + b" ".join(words).decode("utf-8", "replace") + " "
    starts, base = [], set()
    for phrase, label in phrases.items():
        at = places(line, f" {phrase} ")
        starts += [line.count(" ", 0, i) for i in at]
        base |= {label} if at else set()
    labels, spans, score = set(base), [], float(bool(base))
    for notice in notices:
        for start, end, errors in fuzzy_matches(line, notice):
            labels.add(notice.label)
            spans.append((notice.label, line.count(" ", 0, start + 1) - 1 + (line[start] == " "), line.count(" ", 0, end), errors))
            score = max(score, 1 - errors / len(notice.text))
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, sorted(set(spans)))


def search_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                   output: str = "licence") -> DataFrame:
    """Add one struct column (see ``RESULT``) to every row; other columns pass through untouched.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case.
    Null and empty texts have no words and no labels, and score 0.
    """
    prepared = prepare(notices)

    @F.pandas_udf(RESULT)
    def searched(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([search_text(text, phrases, prepared) for text in texts], columns=RESULT.names)
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(output, searched(F.col("text")))
