from collections import Counter

import numpy as np

from tessera.llm.line_labels import LineModel, content_lines, fit_line_model, fit_lines, judge_lines, judge_text, \
    keep_good_documents, line_features

GOOD = ["The river runs past the old mill and on to the sea.", "Nobody knew who had built the bridge.",
        "In winter the road is often closed."] * 8
JUNK = ["Home | News | Login | Help", "BUY!! NOW!! CHEAP!!", "a### b$$$ c%%% d&&&"] * 8


def test_field_learns_lines_and_viterbi_is_the_best_labelling():
    model = fit_lines([(GOOD, True), (JUNK, False)] * 5)
    assert all(content_lines(model, GOOD)) and not any(content_lines(model, JUNK))
    lines = GOOD[:2] + JUNK[:3] + GOOD[2:4]
    score = line_features(lines) @ model.weights
    value = lambda y: sum(s for s, on in zip(score, y) if on) + sum(model.moves[a, b] for a, b in zip(y, y[1:]))
    labels = [[k >> i & 1 for i in range(len(lines))] for k in range(1 << len(lines))]
    assert np.isclose(value([int(x) for x in content_lines(model, lines)]), max(map(value, labels)))


def test_menus_in_good_texts_are_marked():
    """Poor texts also have plain lines, good ones a menu now and then."""
    poor = JUNK[:9] + GOOD[:3]
    model = fit_lines([(GOOD, True), (GOOD[:5] + JUNK[:1] + GOOD[:5], True), (poor, False), (JUNK, False)] * 5)
    text = GOOD[:6] + JUNK[:3] + GOOD[:6] + JUNK[:1]
    assert content_lines(model, text) == [True] * 6 + [False] * 3 + [True] * 6 + [False]
    share = judge_text("\n".join(text), model)[6]
    assert 0.5 < share < 1


def test_counts_equal_plain_loops():
    text = "a b c a b c d\n\nx y\nx y\n  é #$\n" + "one two three " * 3
    words = text.encode().split()
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(i, i + 3)}
    got = judge_text(text, LineModel(np.zeros(10), np.zeros((2, 2))))
    assert got[:5] == (len(words), sum(len(w.decode()) for w in words), 2, 1, len(covered))
    assert got[5] is True and got[7] is False


def test_odd_rows_and_filter(spark):
    docs = spark.createDataFrame([(1, "\n".join(GOOD), 5), (2, "\n".join(JUNK * 3), 5), (3, None, None), (4, "", 5), (None, "\n".join(GOOD[:7]), 5),
                                  (1, "\n".join(GOOD), 5)], "doc_id bigint, text string, verdict int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (None, 1), (4, None)], "doc_id bigint, quality int")
    model = fit_line_model(docs, labels)
    judged = judge_lines(docs, model, "judged").collect()
    assert len(judged) == 6 and judged[2].judged.n_words == 0 and not judged[2].judged.kept
    kept = keep_good_documents(docs, model)
    assert kept.columns == docs.columns and all(r.doc_id != 2 for r in kept.collect())
    untrained = fit_line_model(docs.limit(0), labels.limit(0))
    assert judge_text("\n".join(f"{x} {i}" for i, x in enumerate(GOOD)), untrained)[6] == 1.0
    assert judge_lines(docs.limit(0), untrained).count() == 0
