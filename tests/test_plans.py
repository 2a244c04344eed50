"""Physical plans: pushdown, pruning, shuffle counts, no Python evaluation."""

import pytest
from pyspark.sql import functions as F

from crawlindex import jobs
from crawlindex.operators import clean, graph, index, keywords, rank
from crawlindex.sources import snapshots, tables


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_reaches_the_scan(spark, sf01):
    plan = _plan(jobs.filter_fetched(spark, sf01))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,2)]" in plan


def test_ranking_never_reads_page_text(spark, sf01, tmp_folder):
    pages = clean.clean_pages(tables.scan_crawl(spark, f"{sf01}/webpage.parquet"))
    snapshots.write_snapshot(pages, tmp_folder)
    stored = snapshots.read_snapshot(spark, tmp_folder).withColumn("rank", F.lit(None).cast("double"))
    assert "content" not in _plan(rank.rank_nodes(stored))


@pytest.mark.parametrize(
    "job",
    [
        jobs.link_graph_edges,
        jobs.stub_targets,
        jobs.link_graph_summary,
        jobs.inlink_audit,
        jobs.keyword_candidates,
        jobs.dedup_by_url,
    ],
)
def test_link_jobs_never_read_page_text(spark, sf01, job):
    assert "content" not in _plan(job(spark, sf01))


def test_cleaning_shuffles_and_sorts_text_once(spark, sf01, no_broadcast):
    plan = _plan(clean.clean_pages(tables.scan_crawl(spark, f"{sf01}/webpage.parquet")))
    # Steps below the join's text side: one scan with text, one exchange, one sort.
    text_side = plan[plan.index("SortMergeJoin") :].split("FileScan")[0]
    assert text_side.count("Exchange") == 1 and text_side.count("Sort [") == 1
    above = plan[: plan.index("SortMergeJoin")]
    assert "Exchange" not in above and "Sort [" not in above
    assert sum("content" in line for line in plan.splitlines() if "FileScan" in line) == 1


def test_targets_are_counted_before_they_meet_the_pages(spark, sf01, no_broadcast):
    pages = spark.read.parquet(f"{sf01}/page_state.parquet")
    join_on = _plan(graph.stub_targets(pages)).split("SortMergeJoin")
    assert "Aggregate" not in join_on[0] and "count(1)" in join_on[1]


def test_cells_are_encoded_from_one_scan(spark, sf01):
    assert _plan(jobs.encode_crawl_cells(spark, sf01)).count("FileScan") == 1
    assert _plan(jobs.encode_page_cells(spark, sf01)).count("FileScan") == 1


def test_keyword_extraction_has_no_exchange(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/page_state.parquet")
    assert "Exchange" not in _plan(keywords.extract_keywords(pages, "coded"))


def test_a_rank_round_shuffles_once(spark, tmp_folder, no_broadcast):
    rows = spark.createDataFrame(
        [("a", 1, {"b": ""}, None), ("b", 1, {"a": ""}, None)],
        "url string, out_degree int, outlinks map<string,string>, rank double",
    )
    store = rank.RoundStore(spark, tmp_folder)
    store.write(rank.rank_nodes(rows), 0)
    ranks, lists = store.read(0), store.lists(rows)
    plan = _plan(rank.rank_round(ranks, lists))
    store.release()
    assert plan.count("Exchange") == 1
    # Links are taken apart after the join, so the sorts below it see one row per page.
    assert plan.index("Generate") < plan.rindex("SortMergeJoin")


def test_no_python_evaluation(spark, sf01):
    for df in (
        clean.clean_pages(tables.scan_crawl(spark, f"{sf01}/webpage.parquet")),
        jobs.decode_crawl_cells(spark, sf01),
        jobs.encode_page_cells(spark, sf01),
        jobs.html_to_crawl(spark, sf01),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_words_are_counted_where_their_page_lies(spark):
    pages = spark.createDataFrame(
        [("u1", "B a", "a É b-a", 1.5), ("u2", "", None, None), ("u3", None, "stub", 2.0)],
        "url string, title string, content string, rank double",
    )
    words = index.word_index(index.page_words(pages))
    assert sorted(map(tuple, words.collect())) == [("a", "u1", 3, 1.5), ("b", "u1", 2, 1.5), ("é", "u1", 1, 1.5)]
    assert "Exchange" not in _plan(words)
