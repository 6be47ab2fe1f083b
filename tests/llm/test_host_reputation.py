import pytest

from shingleworks.llm.catalog import page_verdicts
from shingleworks.llm.host_reputation import host_reputation, judge_urls

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def test_rules_and_url_parts(spark):
    cases = {
        "http://A.example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "x://u.com/de/": ("u.com", "/de/", "com/de/", "block"),
        "x://com/fr/a://b/": ("com", "/fr/a://b/", "com/fr/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://h?a/b": ("h", "", None, "allow"),
        "http://É.Net\n/p": ("É.net\n", "/p", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "host") for u in cases], "url string, host string")
    none = spark.createDataFrame([], "url string, good boolean")
    got = {r.row.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, none, RULES).collect()}
    assert got == cases
    assert judge_urls(pages.limit(0), none, RULES).count() == 0


def test_small_hosts_lean_on_their_domain(spark):
    # made-up outcomes: one domain of good pages, one of bad ones, each with a host of a single page
    rows = [(f"http://h{i}.{d}.net/", i % 10 < good) for d, good in (("fine", 9), ("spam", 1)) for i in range(8) for _ in range(50)]
    rows = [(u, k % 10 < (9 if "fine" in u else 1)) for k, (u, _) in enumerate(rows)]
    rows += [("http://new.fine.net/", False), ("http://new.spam.net/", True), (None, None)]
    outcomes = spark.createDataFrame(rows, "url string, good boolean")
    share = {r.host: r for r in host_reputation(outcomes).collect()}
    assert share["h1.fine.net"].share == pytest.approx(0.9, abs=0.05) and share["h1.spam.net"].share == pytest.approx(0.1, abs=0.05)
    assert share["new.fine.net"].share > 0.6 and share["new.spam.net"].share < 0.4
    assert all(r.low <= r.share <= r.high for r in share.values())
    verdicts = {r.host: r.verdict for r in judge_urls(outcomes, outcomes, [], least=0.7).collect()}
    assert verdicts["new.spam.net"] == verdicts["h2.spam.net"] == "block" and verdicts["new.fine.net"] == verdicts["h3.fine.net"] == "allow"


def test_only_hosts_below_the_overall_share_are_blocked(spark):
    # made-up outcomes: hosts that are alike, with 80 % of good pages, and a single poor one
    alike = [(f"http://h{i}.{d}.net/", k % 5 > 0) for d in ("a", "b") for i in range(15) for k in range(10)]
    poor = [("http://poor.a.net/", k % 10 == 0) for k in range(40)]
    for rows, blocked in ((alike, set()), (alike + poor, {"poor.a.net"})):
        outcomes = spark.createDataFrame([*rows, ("http://new.b.net/", None)], "url string, good boolean")
        got = judge_urls(outcomes, outcomes, []).collect()
        assert {r.host for r in got if r.verdict == "block"} == blocked
        assert all(r.share is not None for r in got)


def test_outcomes_come_from_labelled_documents(spark, tmp_path):
    # made-up pages: all look the same, only the labels of their documents tell the hosts apart
    ends = ["", ".html", "/", "?page=2&ref=x", "#top"]
    pages = [(i, f"http://{'bad' if i % 4 == 0 else f'h{i % 4}'}.net/en/{i}{ends[i % 5]}", "<p>" + "word " * 200) for i in range(400)]
    labels = [(i, int(i % 4 > 0 or i % 20 == 0), 0) for i in range(200)] + [(i, 1, int(i % 4 == 0)) for i in range(200, 300)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = page_verdicts(spark, str(tmp_path)).collect()
    assert len(got) == 400 and {r.host for r in got if r.verdict == "block"} == {"bad.net"}
