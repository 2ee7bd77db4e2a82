import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tessera.llm.language_models import ORDER, estimate, fit_languages, identify_languages, windows

SAMPLES = {"en": "the quick brown fox jumps over the lazy dog and then sleeps under that old tree near the river",
           "de": "der schnelle braune fuchs springt über den faulen hund und schläft dann unter dem alten baum am fluss",
           "el": "η γρήγορη καφέ αλεπού πηδάει πάνω από το τεμπέλικο σκυλί και μετά κοιμάται κάτω από το δέντρο"}


def folded(text):
    return " " * (ORDER - 1) + " ".join("".join(c.lower()[0] if c.isalpha() else " " for c in text).split()).join(
        ["" if text[:1].isalpha() else " ", "" if text[-1:].isalpha() else " "])


class PlainKneserNey:
    """The textbook recursion over strings."""

    def __init__(self, texts, symbols):
        top = Counter(t[i:i + ORDER] for t in texts for i in range(len(t) - ORDER + 1))
        self.counts = {ORDER: top}
        for order in range(ORDER - 1, 0, -1):
            self.counts[order] = Counter(g[1:] for g in self.counts[order + 1])
        self.symbols, self.discounts, self.after = symbols, {}, {}
        for order, counts in self.counts.items():
            once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
            self.discounts[order] = once / (once + 2 * twice) if once and twice else 0.5
            self.after[order] = defaultdict(list)
            for gram, n in counts.items():
                self.after[order][gram[:-1]].append(n)

    def prob(self, gram):
        if not gram:
            return 1 / self.symbols
        after, discount = self.after[len(gram)].get(gram[:-1]), self.discounts[len(gram)]
        if not after:
            return self.prob(gram[1:])
        return (max(self.counts[len(gram)][gram] - discount, 0) + discount * len(after) * self.prob(gram[1:])) / sum(after)


def test_models_equal_the_textbook_recursion():
    texts = {lang: [folded(text), folded("A. b?")] for lang, text in SAMPLES.items()}
    rows = [(lang, g, n) for lang, t in (("en", [SAMPLES["en"], "A. b?"]), ("de", [SAMPLES["de"], "A. b?"]), ("el", [SAMPLES["el"], "A. b?"]))
            for g, n in Counter(int(x) for text in t for w in windows(text) for x in w.astype(np.int64)).items()]
    model = estimate(pd.DataFrame(rows, columns=["lang", "gram", "n"]))
    symbols = len({c for t in texts.values() for text in t for c in text[ORDER - 1:]}) + 1
    for text in ["the dog und καφέ", "zzz ы 日本", "a"]:
        entropy, n = model.entropies(text)
        t = folded(text)
        assert n == len(t) - ORDER + 1
        for column, lang in enumerate(model.langs):
            plain = PlainKneserNey(texts[lang], symbols)
            want = -sum(math.log(plain.prob(t[i:i + ORDER])) for i in range(n)) / n
            assert entropy[column] == pytest.approx(want, rel=1e-5)


def made_rows(rng, n):
    """Made-up texts: words of one language in any order."""
    return [(" ".join(rng.choices(SAMPLES[lang].split(), k=rng.choice([5, 20, 50]))), lang) for lang in rng.choices(list(SAMPLES), k=n)]


@pytest.mark.parametrize("cells", [1 << 23, 600])
def test_finds_held_out_languages(spark, cells):
    rng = random.Random(2)
    model = fit_languages(spark.createDataFrame([*made_rows(rng, 300), (None, "fr"), ("12 34", "es"), ("text", None)], "text string, lang string"), cells)
    assert sum(len(g) for g in model.grams[-1:]) * len(model.langs) <= cells
    fresh = [(t, lang, 1) for t, lang in made_rows(rng, 200)]
    odd = [(None, None, 2), ("", None, 2), ("1 + 1 = 2 !", None, 2), ("жук щи язык " * 40, None, 3), ("the river " * 200_000, "en", 1)]
    got = identify_languages(spark.createDataFrame(fresh + odd, "text string, lang string, language int"), model).collect()
    assert sum(r.language_.lang == r.lang for r in got if r.language == 1) >= 199
    assert all(tuple(r.language_) == ("und", 0.0, True) for r in got if r.language == 2)
    assert all(0 < r.language_.score <= 1 for r in got if r.language == 1)
    assert [r.language_.rejected for r in got if r.language == 3] == [True]
    assert sum(r.language_.rejected for r in got if r.language == 1) <= 10


def test_without_labels(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    assert fit_languages(docs) is None
    assert identify_languages(docs, None).first().language.lang == "und"


def test_every_text_calibrates(spark):
    """Languages with one made-up text among thousands have the usual need of that text."""
    single = {f"x{k}": " ".join(random.Random(k).choices("un seul texte parmi tous les autres du monde".split(), k=9)) for k in range(8)}
    model = fit_languages(spark.createDataFrame([*made_rows(random.Random(6), 6000), *((t, lang) for lang, t in single.items())], "text string, lang string"))
    for lang, text in single.items():
        own = model.langs.index(lang)
        assert model.usual[own] == pytest.approx(model.entropies(text)[0][own])
