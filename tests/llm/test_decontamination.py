from crawlindex.llm import decontamination
from tests.llm.rows import DOCUMENTS, documents, prose

QUESTION = (
    "A train leaves the station near Lisbon at 9:15 and travels 120 km in 2 hours before it stops for Maria,"
    " who waits 2 hours; how fast was the train on its way to the coast?"
)


def leaks(spark, texts, items=(QUESTION,)):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in decontamination.contaminated(documents(spark, texts), benchmark).collect()}


def test_template_has_typed_placeholders():
    words, values = decontamination.template("Then Anna ran 3.5 km.\nBob had 7 apples")
    assert words == ["then", "\ue001", "ran", "\ue000", "\ue002", "bob", "had", "\ue000", "apples"]
    assert values == ["anna", "3.5", "km", "7"]


def test_finds_copies_and_new_parameters_but_not_mixed_slots(spark):
    changed = QUESTION.replace("Lisbon", "Porto").replace("120", "95").replace("2 hours", "3 hours").replace("Maria", "Joan")
    mixed = QUESTION.replace("waits 2 hours", "waits 5 hours")
    texts = [f"{prose(1, 90)}. {QUESTION} {prose(2, 90)}", changed, mixed, QUESTION[:60], prose(3, 200), None, "", QUESTION.upper().lower()]
    found = leaks(spark, texts)
    assert found[0, 0].exact and found[0, 0].at_word == 90 and found[0, 0].cover == 1
    assert not found[1, 0].exact
    assert {doc for doc, _ in found} == {0, 1}


def test_finds_new_names_that_begin_sentences(spark):
    item = (
        "Anna has 5 apples and buys 7 more. Anna gives 3 apples to Tom. How many apples does Anna have left?"
    )
    renamed = item.replace("Anna", "Bella")
    texts = [renamed, f"{prose(1, 40)}.\n{renamed.replace('Tom', 'Will')}"]
    found = leaks(spark, texts, [item])
    assert found[0, 0].cover == 1 and not found[0, 0].exact
    assert found[1, 0].cover == 1 and found[1, 0].at_word == 40


def test_finds_longer_names_and_written_out_units(spark):
    item = (
        "A truck with 40 kg of apples drives 120 km from Lisbon to New York before it has to stop, and then another"
        " 35 km to the market in New York where all of the 40 kg are sold."
    )
    texts = [
        item.replace("New York", "Boston"),
        item.replace("km", "kilometers").replace("kg", "kilograms"),
    ]
    found = leaks(spark, texts, [item])
    assert found[0, 0].cover == found[1, 0].cover == 1


def test_inserted_and_missing_words_do_not_split_a_match(spark):
    words = prose(7, 38).split()
    inserted, missing = [*words[:19], "indeed", *words[19:]], words[:19] + words[20:]
    far = [*words[:19], *prose(8, 30).split(), *words[19:]]
    found = leaks(spark, [" ".join(x) for x in (inserted, missing, far)], [" ".join(words)])
    assert {doc: (round(r.cover * 31), r.at_word) for (doc, _), r in found.items()} == {0: (24, 0), 1: (23, 0)}


def test_slots_are_checked_over_the_whole_match(spark):
    item = f"{prose(1, 15)} 12 {prose(2, 8)} 12 {prose(3, 15)}"
    words = item.split()
    same, mixed = ([*words[:19], "indeed", *words[19:]] for _ in range(2))
    same[15] = same[25] = "30"
    mixed[15], mixed[25] = "30", "40"
    assert {doc for doc, _ in leaks(spark, [" ".join(same), " ".join(mixed)], [item])} == {0}


def test_plain_passages_match_a_text_search(spark):
    items = [prose(100 + i, 20) for i in range(12)] + ["too short", None, prose(100, 20)]
    texts = [prose(i, 30) + " " + (items[i % 12] if i % 3 == 0 else prose(500 + i, 20)) for i in range(40)]
    found = leaks(spark, texts, items)
    assert set(found) == {(i, j) for i, t in enumerate(texts) for j, x in enumerate(items) if x and len(x) > 20 and x in t}


def test_short_items_are_found_word_for_word(spark):
    items = ["What is 5 plus 7?", "Is it?", "1 + 2, 3 + 4, 5 + 6, 7 + 8, 9 + 10: odd or even?"]
    texts = [
        f"{prose(1, 50)}\nWhat is 5 plus 7? {prose(2, 9)}",
        "What is 5 plus 8?",
        "So is it? Yes.",
        f"{prose(3, 5)} 1 + 2, 3 + 4, 5 + 6, 7 + 8, 9 + 10: odd or even?",
        "1 + 2, 3 + 4, 5 + 7, 8 + 8, 9 + 11: odd",
        "What is 5",
    ]
    found = leaks(spark, texts, items)
    assert {pair: r.exact for pair, r in found.items()} == {(0, 0): True, (3, 2): True}
    assert found[0, 0].at_word == 50


def test_grouping_of_texts_does_not_change_windows(spark, monkeypatch):
    texts = [f"{prose(i, i % 12)} {QUESTION if i % 4 == 0 else ''} Anna-Maria's x|y | {prose(50 + i, 6)}" for i in range(40)]
    together = leaks(spark, texts)
    monkeypatch.setattr(decontamination, "_GROUP_CHARS", 10)
    assert leaks(spark, texts) == together
    assert {doc for doc, _ in together} == set(range(0, 40, 4))


def test_filter_keeps_clean_null_and_repeated_rows(spark):
    rows = [(1, QUESTION, "a"), (2, "clean", "b"), (2, "clean", "b"), (None, QUESTION, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, QUESTION)] * 2, "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(r.item_id for r in kept.collect()) == ["b", "b", "c"]
    assert decontamination.contaminated(spark.createDataFrame([], DOCUMENTS), benchmark).count() == 0
