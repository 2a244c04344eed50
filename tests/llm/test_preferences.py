from crawlindex.llm import preferences

TURNS = "pair_id long, turn int, role string, text string"

# All turns are made up for the tests.
START = [(0, "system", "Be brief."), (1, "user", "Name a colour.")]


def pairs(spark, chosen, rejected):
    table = lambda sides: spark.createDataFrame([(p, *t) for p, turns in sides.items() for t in turns], TURNS)
    return {r.pair_id: r for r in preferences.preference_pairs(table(chosen), table(rejected)).collect()}


def plain(turns):
    return "".join(f"<|{role}|>\n{text}\n" for _, role, text in turns)


def test_shared_turns_are_rendered_once(spark):
    good = [*START, (2, "assistant", "Blue 😀."), (3, "user", "More"), (4, "assistant", "Red.")]
    bad = [*START, (2, "assistant", "I will not say."), (3, "user", "More")]
    found = pairs(spark, {1: good[::-1], 2: START, 3: good, 4: good}, {1: bad, 2: bad, 3: good, 5: bad})
    assert set(found) == {1, 2, 3}
    first = found[1]
    assert (first.prompt, first.shared_turns) == (plain(START), 2)
    assert first.prompt + first.chosen == plain(good) and first.prompt + first.rejected == plain(bad)
    assert [first.chosen[s.start : s.end] for s in first.chosen_loss] == ["Blue 😀.\n", "Red.\n"]
    assert [first.rejected[s.start : s.end] for s in first.rejected_loss] == ["I will not say.\n"]
    assert (found[2].chosen, found[2].rejected) == ("", plain(bad[2:]))
    assert (found[3].chosen, found[3].rejected, found[3].chosen_loss) == ("", "", [])


def test_repeated_and_null_turns(spark):
    odd = [*START, *START, (2, None, None), (None, "user", "first")]
    found = pairs(spark, {1: odd, None: START}, {1: START, None: START})
    assert found[1].prompt == "" and found[1].chosen == plain([(0, "user", "first"), *START, (2, "", "")])
    empty = spark.createDataFrame([], TURNS)
    assert preferences.preference_pairs(empty, empty).count() == 0
