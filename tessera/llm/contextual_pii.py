"""Personal data: fixed formats, and identifiers found through the words that introduce them.

E-mail and IP addresses, payment cards and phone numbers are matched by format. They and long
hexadecimal keys seed a bootstrap: the one to three words before an instance, or a word and sign
such as ``token =``, are as good as the instances seen after them, and an instance as good as the
phrases before it. Spark scores this pattern-instance graph for a few rounds; whatever follows a
high-scoring phrase is private too, unless the phrase mostly introduces other words, as ``of the`` does.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import free_name
from tessera.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "id")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9_+./@-])[A-Za-z_+./@-]*+[0-9][A-Za-z0-9_+./@-]*+")
SIGNED = re.compile(r"([A-Za-z_-]{2,40})\s{0,3}([:=#])\s{0,3}[\"']?\Z")
WORD = re.compile(r"\w[\w'-]*")
DIGITS = re.compile(r"[0-9]+")
SECRET = re.compile(r"[0-9a-f]{32,}")

FOUND = ("n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, "
         "spans array<struct<kind:int,start:int,end:int>>, "
         "candidates array<struct<patterns:array<string>,instance:string,start:int,end:int,seed:boolean>>")


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses; each @ is looked at once, so long words stay cheap."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = len(before.rstrip(LOCAL_PART)) + free
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def passes_luhn(digits: str) -> bool:
    doubled = sum(int(x) for d in digits[-2::-2] for x in str(2 * int(d)))
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def formatted(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every match by format, by kind and start, in code points."""
    spans = [(0, *span) for span in emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def plain_words(text: str) -> list[str]:
    return WORD.findall(DIGITS.sub("0", text.lower()))


def phrases(before: str) -> list[str]:
    """The last one, two and three words of ``before``, numbers as 0, and its last word with a sign after it."""
    words = plain_words(before)[-3:]
    found = [" ".join(words[i:]) for i in range(len(words))]
    signed = SIGNED.search(before[-48:])
    return [*found, f"{signed[1].lower()} {signed[2]}"] if signed else found


def introduced(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[list[str], str, int, int, bool]]:
    """Matches by format and other identifiers (with a digit), each with the phrases before it; true marks seeds."""
    places, free = [], 0
    for start, end in sorted((a, b) for _, a, b in spans):
        if start >= free:
            places.append((start, end, True))
            free = end
    known, i = len(places), 0
    for m in IDENTIFIER.finditer(text):
        value = m[0].rstrip("./-+")
        start, end = m.start(), m.start() + len(value)
        while i < known and places[i][1] <= start:
            i += 1
        if len(value) >= 6 and (i == known or places[i][0] >= end):
            places.append((start, end, bool(SECRET.fullmatch(value))))
    found, free = [], 0
    for start, end, seed in sorted(places):
        before = phrases(text[max(free, start - 100):start])
        if before:
            found.append((before, text[start:end], start, end, seed))
        free = end
    return found


def written(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def scan_text(text: str | None) -> tuple:
    """The fields of ``FOUND`` for one whole text; null counts as empty."""
    text = text or ""
    spans = formatted(text)
    counts = [sum(kind == k for kind, _, _ in spans) for k in range(4)]
    return (*counts, hashlib.sha256(written(spans).encode()).hexdigest(), spans, introduced(text, spans))


def scan_texts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([scan_text(text) for text in texts],
                        columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "candidates"])


def score_patterns(edges: DataFrame, rounds: int = 3, min_instances: int = 3) -> DataFrame:
    """(pattern, score) from ``edges`` (pattern, instance, seed), distinct pairs.

    A pattern scores the mean confidence of its instances, one doubtful instance added; with fewer
    than ``min_instances`` it scores 0. An instance that is no seed is as sure as its patterns combined.
    """
    scored = edges.withColumn("confidence", F.col("seed").cast("double"))
    for left in range(rounds - 1, -1, -1):
        patterns = scored.groupBy("pattern").agg(
            F.when(F.count(F.lit(1)) >= min_instances, F.sum("confidence") / (F.count(F.lit(1)) + 1)).otherwise(0.0).alias("score"))
        if left:
            doubt = (edges.where("not seed").join(patterns.where("score > 0"), "pattern").groupBy("instance")
                     .agg(F.exp(F.sum(F.log(1 - F.col("score")))).alias("doubt")))
            scored = (edges.join(doubt, "instance", "left")
                      .withColumn("confidence", F.when(F.col("seed"), 1.0).otherwise(1 - F.coalesce("doubt", F.lit(1.0)))).checkpoint())
    return patterns


def phrase_uses(docs: DataFrame, wanted: list[str]) -> DataFrame:
    """``pattern, uses``: how often each of the ``wanted`` phrases of one to three words stands in all texts."""
    shared = docs.sparkSession.sparkContext.broadcast((frozenset(wanted), frozenset(p.rpartition(" ")[2] for p in wanted)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last = shared.value
        for batch in batches:
            uses = Counter()
            for text in batch.column(0).to_pylist():
                words = plain_words(text or "")
                for i in [i for i, word in enumerate(words, 1) if word in last]:
                    uses.update({p for n in (1, 2, 3) if n <= i and (p := " ".join(words[i - n:i])) in known})
            yield pa.record_batch([pa.array(list(uses), pa.string()), pa.array(list(uses.values()), pa.int64())], names=["pattern", "uses"])

    return docs.select("text").mapInArrow(count, "pattern string, uses bigint").groupBy("pattern").agg(F.sum("uses").alias("uses"))


def find_private(docs: DataFrame, min_score: float = 0.7, min_use: float = 0.1) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, counts by format, ``base_sha256`` and all spans.

    Spans are (kind, start, end) with kinds numbered as in ``KINDS``. The scan's small findings are
    checkpointed with a row number, so rows with null or repeated ids stay apart; null and empty texts
    have no spans. No text is shuffled. Of a phrase's uses a share of ``min_use`` must introduce identifiers;
    a word with a sign after it needs none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    scanned = F.pandas_udf(scan_texts, FOUND)
    found = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), scanned(F.col("text")).alias("found"))
             .select("doc_id", "text_hash", "found.*").withColumn("row", F.monotonically_increasing_id()).checkpoint())
    candidates = found.select("row", F.explode("candidates").alias("c")).select("row", F.explode("c.patterns").alias("pattern"), "c.*").drop("patterns")
    edges = candidates.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")).checkpoint()
    good = score_patterns(edges).where(F.col("score") >= min_score).select("pattern").checkpoint()
    plain = good.where(~F.col("pattern").rlike(" [:=#]$"))
    uses = phrase_uses(docs, [row.pattern for row in plain.toLocalIterator()])
    common = (candidates.join(plain, "pattern").groupBy("pattern").count().join(uses, "pattern")
              .where(F.col("count") < min_use * F.col("uses")).select("pattern"))
    good = good.join(common, "pattern", "left_anti")
    added = (candidates.join(good, "pattern").groupBy("row")
             .agg(F.collect_set(F.struct(F.lit(KINDS.index("id")).alias("kind"), "start", "end")).alias("added")))
    clear = lambda x: ~F.exists("spans", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))
    return (found.drop("candidates").join(added, "row", "left")
            .withColumn("spans", F.when(F.col("added").isNull(), F.col("spans"))
                        .otherwise(F.concat("spans", F.array_sort(F.filter("added", clear)))))
            .drop("row", "added"))


def spans_text(spans) -> F.Column:
    """``kind:start:end`` for each span, comma-joined, in the order given."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_text(text: str | None, spans) -> str | None:
    """``text`` with each span replaced by its kind; of overlapping spans the first counts."""
    if text is None or spans is None or not len(spans):
        return text
    out, free = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= free:
            out += [text[free:start], f"<{KINDS[kind].upper()}>"]
        free = max(free, end)
    return "".join([*out, text[free:]])


def mask_texts(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([mask_text(*x) for x in zip(texts, spans)], dtype=object)


def mask_private(docs: DataFrame) -> DataFrame:
    """``docs`` with every private span replaced by its kind, such as ``<EMAIL>``; ``n_chars`` follows the text.

    A null or empty text stays as it is; repeated rows all stay and are masked alike.
    """
    private = free_name(docs, "private")
    keys = ["doc_id", "text_hash"]
    spans = find_private(docs).where(F.size("spans") > 0).groupBy(*keys).agg(F.first("spans").alias("spans"))
    spans = spans.select(F.struct(F.struct(*keys).alias("k"), "spans").alias(private))
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]))
    joined = docs.join(spans, key.eqNullSafe(F.col(private)["k"]), "left")
    text = F.pandas_udf(mask_texts, "string")(docs["text"], F.col(private)["spans"])
    fresh = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return joined.select(*[fresh[c].alias(c) if c in fresh else docs[c] for c in docs.columns])
