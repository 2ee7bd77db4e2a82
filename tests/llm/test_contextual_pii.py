import random
import re

from tessera.llm.contextual_pii import KINDS, emails, find_private, formatted, mask_private

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_formats_equal_plain_patterns():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choice("ab.@@-_ 1.2") for _ in range(rng.randrange(25)))
        assert emails(text) == [m.span() for m in EMAIL.finditer(text)], text
        plain = [m.span() for m in ADDRESS.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
        assert [s[1:] for s in formatted(text) if s[0] == 1] == plain, text


def test_cards_and_phones():
    """Numbers made up for this test."""
    text = "é 4111 1111 1111 1111, 4111 1111 1111 1112, +1 (555) 555-0100. +12 34"
    assert [(KINDS[k], text[a:b]) for k, a, b in formatted(text)] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]


def test_phrases_learned_from_seeds_reveal_other_identifiers(spark):
    """Keys and ids made up for this test."""
    rng = random.Random(6)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    rows = [(i, f'the api_key = "{key()}" was set', "v") for i in range(12)]
    rows += [(50, "api_key = ZX-99821-Q is short, chapter: section12 is no secret", "v"), (51, None, None), (None, "mail a@b.co", None),
             (50, "same id, other text", None), (0, rows[0][1], "v")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, spans string, n_chars bigint")
    found = find_private(docs).collect()
    assert len(found) == len(rows)
    masked = mask_private(docs)
    assert masked.columns == docs.columns
    out = {(r.doc_id, r.text): r for r in masked.collect()}
    assert (50, "api_key = <ID> is short, chapter: section12 is no secret") in out and (50, "same id, other text") in out
    assert out[0, 'the api_key = "<ID>" was set'].n_chars == 28 and (None, "mail <EMAIL>") in out and (51, None) in out
    assert find_private(docs.limit(0)).count() == 0 and mask_private(docs.limit(0)).count() == 0


def test_plain_words_before_seeds_reveal_identifiers(spark):
    """Addresses, keys and ids made up for this test."""
    texts = [f"You can reach our office at clerk{i}@example.org today" for i in range(6)]
    texts += [f"her passport number {i:040x} was read" for i in range(6)]
    texts += ["his passport number AB123456 was read", "reach our office at 555-0100-22, not in building B-123456"]
    texts += [f"the {i:040x} and the moon over the sea and the house in the wood by the lake near the hill under the sky "
              "with the cat on the mat at the door of the barn and all the way to the inn, the mill, the well, the gate, the "
              "field, the pond and the ford, past the 77-1234-5 of the road" for i in range(4)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars bigint")
    masked = {r.doc_id: r.text for r in mask_private(docs).collect()}
    assert masked[12] == "his passport number <ID> was read"
    assert masked[13] == "reach our office at <ID>, not in building B-123456"
    assert "the 77-1234-5 of" in masked[14]


def test_masking_leaves_columns_with_names_of_its_own(spark):
    docs = spark.createDataFrame([(1, "mail a@b.org", "x", "y"), (2, None, None, None)], "doc_id bigint, text string, private string, SPANS string")
    assert sorted(map(tuple, mask_private(docs).collect())) == [(1, "mail <EMAIL>", "x", "y"), (2, None, None, None)]
