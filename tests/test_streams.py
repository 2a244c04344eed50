"""Streams over files that arrive in order, with late versions, copies and restarts."""

import datetime as dt
import glob

import pytest

from crawlindex import schemas
from crawlindex.operators import clean
from crawlindex.sources import cells
from crawlindex.streaming import cells_stream, clean_stream, tables
from tests import compare


def _t(day):
    return dt.datetime(2026, 3, day)


def _rows(df):
    return sorted(
        (tuple(compare.normalize(r[i], f.dataType) for i, f in enumerate(df.schema.fields)) for r in df.collect()),
        key=repr,
    )


# Made-up crawl deliveries: k2 returns with a newer failing version, an older
# version of k1 arrives late, k3 and k4 share a URL, k5 is an exact copy.
ARRIVALS = [
    [
        ("k1", "u1", 2, "One", "c1", {"u2": "x"}, {}, _t(5)),
        ("k2", "u2", 2, "Two", None, {"u1": ""}, {"u1": "y"}, _t(2)),
        ("k4", "u3", 2, "Four", "c4", {}, {}, _t(3)),
    ],
    [
        ("k2", "u2", 3, "Two", "c2", {}, {}, _t(6)),
        ("k3", "u3", 2, "Three", "c3", None, None, _t(4)),
        ("k1", "u1", 2, "Old", "old", {}, {}, _t(1)),
    ],
    [
        ("k5", "u5", 2, "Five", "c5", {}, {}, _t(7)),
        ("k5", "u5", 2, "Five", "c5", {}, {}, _t(7)),
        ("k3", "u9", 2, "Moved", "c3", {}, {}, _t(8)),
    ],
]


def _deliver(spark, folder, batches, first=0):
    for i, batch in enumerate(batches, start=first):
        spark.createDataFrame(batch, schemas.CRAWL).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_clean_stream_equals_batch_cleaning(spark, tmp_folder):
    src = f"{tmp_folder}/in"
    _deliver(spark, src, ARRIVALS[:2])
    clean_stream.clean_pages_stream(
        spark, f"{src}/*", f"{tmp_folder}/out", f"{tmp_folder}/ckpt", files_per_batch=1
    )
    _deliver(spark, src, ARRIVALS[2:], first=2)
    pages = clean_stream.clean_pages_stream(
        spark, f"{src}/*", f"{tmp_folder}/out", f"{tmp_folder}/ckpt", files_per_batch=1
    )
    everything = spark.createDataFrame([r for b in ARRIVALS for r in b], schemas.CRAWL)
    assert _rows(pages) == _rows(clean.clean_pages(everything))
    urls = {r.url: r.title for r in pages.collect()}
    assert urls == {"u1": "One", "u3": "Four", "u5": "Five", "u9": "Moved"}


@pytest.mark.parametrize("commits", [0, 1, 2])
def test_clean_batch_may_stop_anywhere_and_run_again(spark, tmp_folder, monkeypatch, commits):
    batches = [spark.createDataFrame(rows, schemas.CRAWL) for rows in ARRIVALS[:2]]
    run = clean_stream.CleanBatches(tmp_folder)
    run(batches[0], 0)
    write, left = clean_stream.tables.commit, [commits]

    def stopping(*args):
        if not left[0]:
            raise InterruptedError
        left[0] -= 1
        write(*args)

    with monkeypatch.context() as patched:
        patched.setattr(clean_stream.tables, "commit", stopping)
        if commits < 2:
            with pytest.raises(InterruptedError):
                run(batches[1], 1)
        else:
            run(batches[1], 1)
    run(batches[1], 1)
    got = clean_stream.tables.read_or_empty(spark, run.pages_path, schemas.CLEAN_PAGE)
    assert _rows(got) == _rows(clean.clean_pages(batches[0].union(batches[1])).select(*schemas.CLEAN_PAGE.fieldNames()))
    with pytest.raises(ValueError, match="later batches"):
        run(batches[0], 0)


def test_a_small_batch_writes_one_part_of_each_table(spark, tmp_folder):
    run = clean_stream.CleanBatches(tmp_folder)
    rows = [(f"k{i}", f"u{i}", 2, "T", "c", {}, {}, _t(1)) for i in range(50)]
    run(spark.createDataFrame(rows, schemas.CRAWL), 0)
    before = set(glob.glob(f"{tmp_folder}/*/rows/*/*"))
    assert len(before) > 10
    run(spark.createDataFrame([("k7", "u7", 2, "New", "c", {}, {}, _t(2))] + rows[:5], schemas.CRAWL), 1)
    new = set(glob.glob(f"{tmp_folder}/*/rows/*/_part=*")) - before
    assert sorted(x.split("/")[3] for x in new) == ["pages", "versions"]
    got = clean_stream.tables.read_or_empty(spark, run.pages_path, schemas.CLEAN_PAGE)
    assert {r.url: r.title for r in got.collect()} == {f"u{i}": "New" if i == 7 else "T" for i in range(50)}


def test_cells_stream_keeps_the_newest_version(spark, tmp_folder):
    def enc(s):
        return s.encode("utf-8")

    arrivals = [
        [("r1", "f", "bas", enc("u1"), _t(5)), ("r1", "p", "t", enc("new"), _t(5))],
        [("r1", "p", "t", enc("old"), _t(1)), ("r1", "f", "st", b"\x00\x00\x00\x02", _t(2)),
         ("r2", "il", "u1", enc("a"), _t(3)), ("r2", "il", "u1", enc("a"), _t(3))],
    ]
    for i, batch in enumerate(arrivals):
        spark.createDataFrame(batch, schemas.CELLS).coalesce(1).write.parquet(f"{tmp_folder}/in/p{i}")
    rows = cells_stream.decode_cells_stream(
        spark, f"{tmp_folder}/in/*", f"{tmp_folder}/out", f"{tmp_folder}/ckpt", files_per_batch=1
    )
    everything = spark.createDataFrame([r for b in arrivals for r in b], schemas.CELLS)
    assert _rows(rows) == _rows(cells.decode_crawl_cells(everything).select(*schemas.CRAWL_ROW.fieldNames()))
    got = {r.row_key: r for r in rows.collect()}
    assert got["r1"].title == "new" and got["r1"].status == 2 and got["r2"].inlinks == {"u1": "a"}


def test_cleaning_stream_moves_text_once_to_each_table(spark, tmp_folder, monkeypatch):
    plans, commit = [], tables.commit

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        commit(df, *args, **options)

    monkeypatch.setattr(tables, "commit", noted)
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        _deliver(spark, f"{tmp_folder}/in", ARRIVALS[:1])
        clean_stream.clean_pages_stream(spark, f"{tmp_folder}/in/*", f"{tmp_folder}/out", f"{tmp_folder}/checkpoint")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    texts = [line for line in plans[1].splitlines() if "content:" in line.partition("ReadSchema")[2]]
    assert plans[0].count("Exchange") == 1 and len(texts) == 1
