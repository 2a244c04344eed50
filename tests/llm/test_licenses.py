import random
import re

from crawlindex.llm import licenses
from tests.llm.rows import DOCUMENTS, documents, prose


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for label, phrase in licenses.PHRASES.items():
        p = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_match_a_plain_search(spark):
    texts = [
        "The MIT License, mit-license; MIT\nLICENSE", "Apache License 2.0 and GNU General Public License",
        "general public licenses", "general public general public license", "permit license", "apache é license",
        None, "", "mit", "...", "mit license " * 3000,
    ]
    found = licenses.find_licenses(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_words, r.n_phrases, r.first_word, r.last_word, r.phrase_labels) for r in found}
    assert got == {i: plain_scan(t) for i, t in enumerate(texts)}


def test_templates_survive_small_edits(spark):
    text = licenses.TEMPLATES["mit-text"]
    edited = text.replace("free of charge", "free of any charge")
    found = licenses.find_licenses(documents(spark, ["intro " + text, edited, " ".join(text.split()[:5])])).collect()
    by_doc = {r.doc_id: r for r in found}
    assert (by_doc[0].labels, by_doc[0].score, by_doc[0].spans[0].start) == ("mit-text", 1.0, 1)
    assert by_doc[1].labels == "mit-text" and 0.6 < by_doc[1].score < 1
    assert (by_doc[2].labels, by_doc[2].score) == ("", 0.0)


def test_scattered_words_are_no_licence(spark):
    rng = random.Random(4)
    texts = []
    for text in licenses.TEMPLATES.values():
        words = text.split()
        for gap in (1, 3):
            pairs = [" ".join(words[i : i + 2]) for i in range(len(words) - 1)]
            rng.shuffle(pairs)
            texts.append(" ".join(f"{p} {prose(rng.randrange(10**6), gap)}" for p in pairs))
            in_order = [f"{w} {v} {prose(rng.randrange(10**6), gap)}" for w, v in zip(words[::2], words[1::2])]
            texts.append(" ".join(in_order))
    found = licenses.find_licenses(documents(spark, texts)).collect()
    assert {r.labels for r in found} <= {"", "apache", "mit", "gpl"}  # phrases need two or three words only


def test_licence_lines_get_their_labels(spark):
    lines = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Released under the MIT License.": "mit",
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "CC BY 4.0": "cc-by",
        "CC-BY-SA-3.0": "cc-by-sa",
        "cc by-nd": "cc-by-nd",
        "CC BY-NC-SA 4.0, and CC BY 4.0 for the data": "cc-by,cc-by-nc-sa",
        "by cc, nc": "",
    }
    found = licenses.find_licenses(documents(spark, list(lines))).collect()
    assert {list(lines)[r.doc_id]: r.labels for r in found} == lines
    assert sum(r.n_phrases for r in found) == 3


def test_each_passage_is_told_from_the_others(spark):
    labels = list(licenses.TEMPLATES)
    found = licenses.find_licenses(documents(spark, list(licenses.TEMPLATES.values()))).collect()
    assert {labels[r.doc_id]: set(r.labels.split(",")) - set(licenses.PHRASES) for r in found} == {x: {x} for x in labels}


def test_repeated_and_null_ids_return_a_row_each(spark):
    docs = spark.createDataFrame([(1, "mit license")] * 2 + [(None, "x")], "doc_id long, text string")
    found = licenses.find_licenses(docs).collect()
    assert sorted((r.doc_id or 0, r.n_phrases) for r in found) == [(0, 0), (1, 1), (1, 1)]


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], DOCUMENTS)).count() == 0
