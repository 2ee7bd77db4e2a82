import random

from tessera.llm.overlap_join import near_duplicates, one_of_each, similar_sizes, texts_of

ASCII_SPACE = " \t\n\v\f\r"


def shingles(text, size):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def expected(rows, size, percent):
    sets = [(i, shingles(t, size)) for i, t in rows]
    group = {i: i for i, _ in rows if i is not None}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if i is not None and j is not None and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return sorted(((i, len(s), None if i is None else root(i)) for i, s in sets), key=str)


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def made_rows():
    """Made-up texts: copies with more and more edits, shared passages, tiny texts, repeats and nulls."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = [rng.choice(vocabulary) for _ in range(30)]
    rows = [(1, None), (2, ""), (3, " \n "), (4, "A b"), (5, "a B"), (6, "a b c d"), (7, "a b c d e"), (None, "a b c d"),
            (8, "same same same same same same"), (9, "same same same same same same same")]
    for base in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([8, 20, 60, 200]))] + passage
        rows += [(10 + base * 12 + k, edited(rng, words, k // 2)) for k in range(12)]
    return rows + [rows[20], (rows[21][0], "another text under a used id")]


def test_components_equal_brute_force(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for part in (2_000_000, 500):
        got = near_duplicates(docs, 4, 85, part_shingles=part).collect()
        assert sorted(map(tuple, got), key=str) == expected(rows, 4, 85)


def test_one_of_each_keeps_columns_and_smallest_id(spark):
    words = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(2, words, "x", 1), (1, words + " end", "y", 1), (3, "other text", None, 1), (None, None, None, 1)],
                                 "doc_id bigint, text string, component_id string, part int")
    for limit in (4_000_000, 0):
        got = one_of_each(docs.unionByName(docs.where("doc_id = 3")), max_broadcast=limit)
        assert got.columns == docs.columns
        assert sorted(r.doc_id or 0 for r in got.collect()) == [0, 1, 3]
    assert one_of_each(docs.limit(0)).count() == 0


def test_only_documents_with_company_of_their_size_are_searched(spark):
    members = spark.createDataFrame([(1, 1, 100), (1, 2, 79), (1, 3, 64), (1, 4, 125), (1, 5, 10), (7, 7, 50), (7, 8, 90)],
                                    "block bigint, doc_id bigint, n_shingles bigint")
    assert sorted(map(tuple, similar_sizes(members, 80).collect())) == [(1, 1), (1, 4), (2, 2), (2, 3)]


def test_texts_of_leaves_most_other_documents_out(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "string(id) as text")
    ids = docs.where("doc_id % 10 = 0").select("doc_id")
    got = {row.doc_id for row in texts_of(docs, ids).collect()}
    assert set(range(0, 20_000, 10)) <= got and len(got) < 6_000
    assert texts_of(docs, ids.limit(0)).count() == 0
