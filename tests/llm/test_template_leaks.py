from tessera.llm.template_leaks import find_leaks, without_leaks

ITEM = "If Anna walks 12 km in 3 hours and then rests while Ben walks the same way in 4 hours, how fast does Anna walk on average"
CHANGED = "If Carla walks 20 miles in 5 days and then rests while Otto walks the same way in 6 days, how fast does Carla walk on average"
MIXED = CHANGED.replace("does Carla", "does Peter")
CLEAN = "the cat sat on the mat and looked at the moon while nobody else in the house was awake to see it"


def test_leaks_need_consistent_slots(spark):
    """The question texts are made up for this test."""
    rows = [(1, f"{CLEAN} {ITEM} {CLEAN}"), (2, f"{CLEAN}, {CHANGED}. {CLEAN}"), (3, MIXED), (4, CLEAN), (5, None), (6, ""),
            (None, ITEM), (1, CLEAN), (1, f"{CLEAN} {ITEM} {CLEAN}")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, window string")
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "too short"), (7, ITEM)], "item_id bigint, text string")
    for most in (4_000_000, 0):
        found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, items, max_broadcast=most).collect()}
        assert {k for k, r in found.items() if r.share == 1} == {(1, 7), (2, 7), (None, 7)}
        assert found[1, 7].changed_slots == 0 < found[2, 7].changed_slots
        assert (4, 7) not in found
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} >= {(4, CLEAN), (5, None), (6, ""), (1, CLEAN)}
    assert without_leaks(docs, items.limit(0)).count() == len(rows) and find_leaks(docs.limit(0), items).count() == 0


def found_items(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {(r.doc_id, r.item_id): r for r in find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")).collect()}


def test_copies_in_capitals(spark):
    found = found_items(spark, [f"{CLEAN} {ITEM.upper()}", ITEM.upper().replace("12 KM", "15 KM"), CLEAN.upper()], [ITEM])
    assert {k: (r.share, r.changed_slots) for k, r in found.items()} == {(0, 0): (1, 0), (1, 0): (1, 1)}


def test_clashing_values_keep_the_rest_of_a_question(spark):
    """The second text gives two numbers the same new value, the third gives one number two new values."""
    item = ITEM.replace("4 hours", "3 hours")
    found = found_items(spark, [CLEAN, CHANGED.replace("6 days", "5 days"), CHANGED], [ITEM, item])
    assert found[1, 0].share == 1 and found[1, 1].share == 1
    assert found[2, 0].share == 1 and 0.8 < found[2, 1].share < 1
    assert not {(0, 0), (0, 1)} & set(found)


def test_items_shorter_than_a_window(spark):
    question = "What is the capital city of France?"
    found = found_items(spark, [question, f"{CLEAN}. {question} {CLEAN}", f"{CLEAN} the capital city of France", CLEAN],
                        [question, "How many legs do 3 dogs have?", "too short", ITEM])
    assert {k: r.share for k, r in found.items()} == {(0, 0): 1, (1, 0): 1}


def test_columns_may_have_the_names_of_helpers(spark):
    items = spark.createDataFrame([(1, ITEM)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, ITEM, "x", 1), (2, CLEAN, "y", 2), (3, None, None, None)], "doc_id bigint, text string, leak string, text_hash int")
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
