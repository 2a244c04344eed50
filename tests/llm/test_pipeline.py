"""The corpus pipeline, stage by stage and as a whole, over made-up documents."""

import pytest

from tests.llm.rows import prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")

FOOTER = "this made-up footer stands under every one of the pages"
ITEM = prose(77, 40)
# Columns named like those that the stages use inside.
SCHEMA = "doc_id long, text string, toxicity string, n_lines string, n_dropped string, fingerprint string, item_id string"


def _rows():
    texts = {i: f"{prose(i, 80)}\n{FOOTER}" for i in range(40)}
    texts |= {i: f"{prose(i, 40)} grumblewit zorkface grumblewit {prose(900 + i, 40)}" for i in range(40, 60)}
    texts |= {60: texts[3], 61: f"{prose(61, 30)} {ITEM} {prose(62, 30)}", 62: None, 63: "", 64: " \n"}
    return [(i, t, "a", "b", "c", "d", f"row {i}") for i, t in texts.items()] + [(None, prose(99, 50), *"abcde")]


@pytest.fixture()
def folder(spark, tmp_folder):
    spark.createDataFrame(_rows(), SCHEMA).write.parquet(f"{tmp_folder}/documents.parquet")
    # Made-up insults stand for toxic wording.
    labels = [(i, 0, int(40 <= i < 60)) for i in range(60) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    return tmp_folder


def test_each_stage_drops_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.collect()}
    gone = {
        "toxicity": set(range(40, 60)),
        "line dedup": set(),
        "near duplicates": {60, 63, 64},
        "decontamination": {61},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert ids - {r.doc_id for r in rows} == gone[name], name
        assert all(r[2:6] == ("a", "b", "c", "d") for r in rows if r.doc_id is not None)
        if name == "line dedup":
            assert [r.doc_id for r in rows if FOOTER in (r.text or "")] == [60]


def test_whole_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    # Line dedup left the footer in 60 alone, which so differs from the text that it copied.
    assert {r.doc_id for r in packed} == {*range(40), 60, 62, None}


def test_empty_and_one_sided_tables(spark, folder, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
    other = str(tmp_path)
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{other}/documents.parquet")
    spark.createDataFrame([(i, 0, 1) for i in range(9)], "doc_id long, quality int, toxic int").write.parquet(f"{other}/labels.parquet")
    full = spark.read.parquet(f"{other}/documents.parquet")
    assert corpus_pipeline.reject_toxic(spark, full, other).count() == full.count()
