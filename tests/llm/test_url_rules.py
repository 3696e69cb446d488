"""URL rules against a plain loop over all rules."""

import random
import re

from itinera.llm import url_rules


def plain_verdict(url, rules):
    m = re.match(r"[^:]*?://([^/?#]*)([^?#]*)", url or "") if "://" in (url or "") else None
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fitting = [
        (len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_rules_equal_plain_matching(spark):
    rng = random.Random(1)
    hosts = ["org", "example.org", "a.example.org", "b.a.example.org", "com", "ample.org", "example.com", "x-y.com"]
    paths = ["", "/", "/es/", "/es/1", "/en", "/en/1/2", "/é"]
    rules = list({(rng.choice(hosts), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(30)}.items())
    rules = [(h, p, v) for (h, p), v in rules]
    urls = [f"HTTP://{rng.choice(['', 'www.', 'A.'])}{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/es/', '#top', 'z'])}" for _ in range(600)]
    urls += [None, "", "no scheme", "x://", "https://example.org/es/hot"] + ["https://example.org/es/hot"] * 300
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    judged = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), ranges=7)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame([("org", "/", "block"), ("org", "/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    assert [r.verdict for r in url_rules.judge_urls(pages, rules).collect()] == ["block"]
    assert [r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()] == ["allow"]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
