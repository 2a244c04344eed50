import pytest
from pyspark.sql import functions as F

from crawlindex.operators import clean, index, keywords, rank
from crawlindex.plans import indexing
from crawlindex.plans.profiles import CODED, DOCUMENTED
from tests import golden


def _ranks(df):
    return {r.url: r.rank for r in df.collect()}


def _assert_ranks(got, want):
    assert set(got) == set(want)
    for url, value in want.items():
        if value is None:
            assert got[url] is None, url
        else:
            assert got[url] == pytest.approx(value, abs=1e-9), url


def test_clean_pages(spark):
    pages = {r.url: r for r in clean.clean_pages(golden.crawl(spark)).collect()}
    assert sorted(pages) == ["a", "b", "c", "d", "e", "f", "h"]
    assert pages["a"].title == "Alpha" and pages["a"].content == "ca"
    assert pages["b"].content == ""
    assert pages["e"].title == "" and pages["e"].outlinks == {} and pages["e"].out_degree == 0
    assert pages["h"].in_degree == 1 and pages["h"].inlinks == {"": ""}
    assert (pages["d"].out_degree, pages["d"].in_degree) == (4, 0)


@pytest.mark.parametrize("rounds,want", [(1, golden.CODED_1), (2, golden.CODED_2), (9, golden.CODED_9)])
def test_coded_ranks(spark, tmp_folder, rounds, want):
    pages = clean.clean_pages(golden.crawl(spark)).withColumn("rank", F.lit(None).cast("double"))
    rule = rank.RankRule(iterations=rounds)
    _assert_ranks(_ranks(rank.pagerank(pages, rule, store=tmp_folder)), want)


def test_documented_ranks(spark, tmp_folder):
    pages = clean.clean_pages(golden.crawl(spark)).withColumn("rank", F.lit(None).cast("double"))
    _assert_ranks(_ranks(rank.pagerank(pages, rank.DOCUMENTED, store=tmp_folder)), golden.DOCUMENTED_10)


@pytest.mark.parametrize("style,want", [("coded", golden.CODED_KEYWORDS), ("documented", golden.DOCUMENTED_KEYWORDS)])
def test_keywords(spark, style, want):
    pages = clean.clean_pages(golden.crawl(spark))
    got = {r.url: r.keyword for r in keywords.extract_keywords(pages, style).collect()}
    assert got == want


@pytest.mark.parametrize("profile,want", [(CODED, golden.CODED_INDEX), (DOCUMENTED, golden.DOCUMENTED_INDEX)])
def test_index(spark, tmp_folder, profile, want):
    folders = indexing.RunFolders(tmp_folder)
    postings = indexing.crawl_to_index(golden.crawl(spark), profile, folders)
    assert {(r.keyword, r.url) for r in postings.collect()} == want


def test_formatted_postings(spark, tmp_folder):
    postings = indexing.crawl_to_index(golden.crawl(spark), CODED, indexing.RunFolders(tmp_folder))
    coded = {r.url: r.posting for r in index.format_postings(postings, "coded").collect()}
    assert coded["a"] == "0.230720ca"
    doc = indexing.crawl_to_index(
        golden.crawl(spark), DOCUMENTED, indexing.RunFolders(tmp_folder + "/doc")
    )
    documented = {r.url: r.posting for r in index.format_postings(doc, "documented").collect()}
    assert documented["a"] == "0.735932##ca"
