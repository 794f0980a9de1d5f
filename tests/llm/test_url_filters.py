import os

import duckdb

from billtide.llm.url_filters import JUDGED_PAGES_SQL, RULES, judge_addresses, judged_pages


def test_matches_reference_sql(spark):
    for load in ("sf0.001", "sf0.01", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], load)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
        rows = judged_pages(spark, folder)
        want = con.execute(f"SELECT {', '.join(rows.columns)} FROM ({JUDGED_PAGES_SQL})").fetchall()
        assert sorted(map(str, map(tuple, rows.collect()))) == sorted(map(str, want))


def test_odd_addresses(spark):
    urls = {None: (None, "allow"), "": (None, "allow"), "net/x": (None, "allow"), "http://net": (None, "allow"), "http://NET/": ("net/", "block"),
            "x://planet/": (None, "allow"), "ftp://a.example.net/en/?q": ("example.net/en/", "allow"), "http://example.net/EN/": ("net/", "block"),
            "http://example.com/de": (None, "allow"), "http://example.com/de/a://b.net/": ("example.com/de/", "block"),
            "http://a.org/fr/#x": ("org/fr/", "allow"), "http://a.net?x=/en/": (None, "allow")}
    pages = spark.createDataFrame([(u, "old", 1) for u in urls] * 2, "url string, verdict string, best int")
    got = judge_addresses(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        assert (r["rule"], r["verdict"]) == urls[r["url"]], r
    assert judge_addresses(pages.limit(0), spark.createDataFrame(RULES, "rule string, verdict string")).count() == 0
