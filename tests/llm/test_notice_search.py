import re

from tessera.llm.notice_search import PHRASES, NOTICES, fuzzy_matches, prepare, search_notices, search_text


def test_phrases_equal_a_plain_loop():
    texts = ["Under the MIT-license, under (the) mit license under the mit license", "cc by nc cc-BY-nc xcc by nc", None, "",
             "Apache License, Version 2.0 é apache license version 2", "\x7f\x00 a_b", "the mit license"]
    for text in texts:
        folded = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        got = search_text(text, PHRASES, prepare(NOTICES))
        assert got[:5] == (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))
        assert {x for _, x in places} <= set(got[5].split(",")) | {""}


def test_every_allowed_error_is_found():
    notice = prepare({"gnu general public license": "gpl"})[0]
    text = "gnu general public license"
    for i in range(len(text)):
        for changed in (text[:i] + text[i + 1:], text[:i] + "q" + text[i + 1:], text[:i] + "q" + text[i:]):
            for j in (3, 20):
                twice = changed[:j] + "z" + changed[j + 1:]
                assert fuzzy_matches(f"some words {twice} and more", notice), twice
    assert not fuzzy_matches("gnu gxnxrxl public license", notice)


def test_misspelt_notice_before_an_exact_one():
    notice = prepare({"all rights reserved": "x"})[0]
    assert fuzzy_matches(" all rigts reserved all rights reserved ", notice) == [(1, 19, 1), (20, 39, 0)]


def test_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "Relesed under the MIT licence", 1), (2, None, 1), (None, "", 1)], "doc_id bigint, text string, labels int")
    rows = search_notices(docs).collect()
    assert rows[0].labels == 1 and rows[0].licence.labels == "mit" and 0.9 < rows[0].licence.score < 1
    assert rows[0].licence.notices[0].first_word == 0 and rows[0].licence.notices[0].end_word == 5
    assert rows[1].licence.first_word is None and rows[2].licence.n_words == 0
    assert search_notices(docs.limit(0)).count() == 0
