"""Url decisions against a plain reading of the rules, on urls made up for the tests."""

import random
import re

from veritab.llm.url_rules import RULES, judge_urls

SCHEMA = "page_id long, url string, host int, parts string"


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(str(r)), default=None)


def test_every_url_is_judged(spark):
    pick = random.Random(1)
    urls = []
    for i in range(1500):
        host = pick.choice(["www.", "blog.", ""]) + pick.choice(["a", "b", "Ünder"]) + "." + pick.choice(["example.", ""]) + pick.choice(["com", "NET", "org"])
        urls.append(f"https://{host}/{pick.choice(['en', 'de', 'fr'])}/{i}{pick.choice(['', '?ref=x', '#top', '?u=http://a.net/'])}")
    urls += [None, "", "net/", "http://", "http://example.net", "http://x.example.net?/en/", "http://example.net/en", "a://b://c.net/"]
    urls += ["http://xexample.com/de/1", "http://net/", "http://a.org/fr/\nx", "http://a.org/" + "x/" * 20_000, urls[0]]
    got = judge_urls(spark.createDataFrame([(i, url, 0, None) for i, url in enumerate(urls)], SCHEMA))
    rows = {r.page_id: r for r in got.collect()}
    assert len(rows) == len(urls) == got.count()
    for i, url in enumerate(urls):
        host, path, rule = plain(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, str(rule) if rule else None)
        assert rows[i].verdict == rule.verdict if rule else rows[i].verdict in ("allow", "block")
    # The list blocks /de/ wherever it decides on it, and allows most of /en/ below example.
    open_ = [r for r in rows.values() if r.rule is None and r.path.startswith("/de/")]
    assert open_ and all(r.verdict == "block" for r in open_)


def test_nothing_decided_and_nothing_there(spark):
    df = spark.createDataFrame([(1, "http://a.com/x", 0, None), (1, "http://a.com/x", 0, None), (None, None, None, None)], SCHEMA)
    assert [r.verdict for r in judge_urls(df).collect()] == ["allow"] * 3
    assert judge_urls(df.limit(0)).count() == 0
