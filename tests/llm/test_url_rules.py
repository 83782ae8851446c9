import re

import numpy as np

from lagcast.llm.url_rules import RULES, DigestArray, judge_pages, judge_urls

SCHEMA = "page_id long, url string, host int"


def plain_verdict(url, rules):
    found = re.match(r"(.*?)://([^/?#]*)([^?#]*)", url or "", re.S)
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in found[2]) if found else ""
    path = found[3] if found else ""
    fits = []
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        if host and (host == name or host.endswith("." + name)) and path.startswith(slash + rest):
            fits.append((len(rule), len(name), rule, verdict))
    if fits:
        return host, path, *max(fits)[2:]
    return host, path, None, "allow" if host else "block"


def check(spark, urls, rules, **settings):
    table = spark.createDataFrame([(k, u, 1) for k, u in enumerate(urls)], SCHEMA).repartition(3)
    rows = judge_urls(table, spark.createDataFrame(rules, "verdict string, rule string"), **settings).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls)))
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(urls[r.page_id], rules), urls[r.page_id]


def test_pages_match_plain_comparison(spark, data_dir):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url").collect()}
    rows = judge_pages(spark, data_dir).collect()
    assert len(rows) == len(pages)
    assert all((r.host, r.path, r.rule, r.verdict) == plain_verdict(pages[r.page_id], RULES) for r in rows)


def test_odd_addresses_and_several_files(spark):
    urls = [None, "", "no address", "://", "http://", "http:///x", "http://ORG", "http://ORG/", "HTTPS://a.b.Example.ORG/es/1?x=/es/",
            "https://notexample.org/es/", "http://example.org/en/1", "http://example.org/en/2", "http://x.example.org?q=http://y.com/de/",
            "http://ÉX.com/dé/x", "http://com/de/#a", "a://b://c/d", "http://a.com/" + "de/" * 20000, "http://..org/\n", "http://h.net/é"]
    check(spark, urls, RULES)
    rules = RULES + [("block", f"h{k}.net/p{k % 7 * 'x'}") for k in range(60)] + [("block", "com/dé/"), ("allow", "net"), ("allow", "b.c/d"), ("block", "c/dxy")]
    check(spark, urls + [f"http://w.h{k}.net/pxxx" for k in range(60)] + ["http://b.c/dxyz"], rules, rules_per_file=20)
    check(spark, urls[:4], [])


def test_equal_digests_are_told_apart():
    numbers = {b"a": 1, b"b": 2, b"c": 3}
    array = DigestArray.of(numbers)
    last = array.text[array.starts[2]:].tobytes()
    same = array._replace(digests=np.full(3, array.digests[2]))
    assert same.find([last, b"z"]).tolist() == [numbers[last], -1]
    assert same._replace(text=np.frombuffer(b"xyz", np.uint8)).find([last]).tolist() == [-1]
    assert DigestArray.of({}).find([b"a"]).tolist() == [-1]


def test_empty_table(spark):
    rules = spark.createDataFrame(RULES, "verdict string, rule string")
    assert judge_urls(spark.createDataFrame([], SCHEMA), rules).count() == 0
