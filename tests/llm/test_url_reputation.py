"""Reputation of hosts that no rule has decided on."""

from __future__ import annotations

from pyspark.sql import functions as F

from crmflow.llm.host_reputation import Rule, host_levels, judge_urls


def test_a_list_that_only_blocks_leaves_other_hosts_alone(spark):
    urls = [f"http://bad{i % 5}.com/ads/{i}" for i in range(200)] + ["http://new.org/", "http://other.com/a", "http://bad1.com/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("com", "/ads/", False)]
    found = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    assert [found[i] for i in (0, 200, 201, 202)] == ["block", "allow", "allow", "block"]


def test_neighbours_below_a_shared_suffix_stay(spark):
    """Hosts under co.uk, or under a given hosting service, don't answer for each other."""
    rules = [Rule(f"bad{i}.{s}", "/", False) for i in range(30) for s in ("co.uk", "pages.example")]
    rows = [f"http://bad{i}.{s}/{n}" for i in range(30) for s in ("co.uk", "pages.example") for n in range(9)]
    rows += ["http://library.co.uk/", "http://museum.pages.example/", "http://ok.net/"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    found = {r.host: r.verdict for r in judge_urls(pages, rules, suffixes=["pages.example"]).collect()}
    assert all(verdict == ("block" if host.startswith("bad") else "allow") for host, verdict in found.items())


def test_suffix_and_registered_domain(spark):
    hosts = ["a.b.co.uk", "co.uk", "x.y.example.com", "com", "", "me.pages.example", "10.0.0.1", "example.org.au"]
    suffix, domain = host_levels(F.col("host"), ["pages.example"])
    found = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", suffix, domain).collect()
    assert [tuple(r)[1:] for r in found] == [
        ("co.uk", "b.co.uk"), ("co.uk", "co.uk"), ("com", "example.com"), ("com", "com"), ("", ""),
        ("pages.example", "me.pages.example"), ("1", "0.1"), ("org.au", "example.org.au"),
    ]
