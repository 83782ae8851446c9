import hashlib
import re

import pytest

from lagcast.llm.decontaminate import benchmark_hits


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    rows = [(i, t) for i, t in list(texts.items())[::9] if len(words(t)) < 400]
    rows += [(900, "one, TWO"), (901, None), (902, "..."), (None, "rights reserved"), (903, rows[0][1]), (903, rows[1][1])]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_hits_match_a_plain_search(corpus, texts, benchmark, block_bytes):
    windows = {}
    for item, text in benchmark.collect():
        own = words(text)
        for k in range(max(len(own) - 9, 1) if own else 0):
            windows.setdefault(tuple(own[k: k + 10]), set()).add(item)
    got = benchmark_hits(corpus, benchmark, block_bytes=block_bytes).collect()
    assert len(got) == len(texts) and any(r.contaminated for r in got)
    for row in got:
        own, hit, items = words(texts[row.doc_id]), set(), set()
        for width in {len(w) for w in windows}:
            for k in range(len(own) - width + 1):
                if found := windows.get(tuple(own[k: k + width])):
                    hit |= set(range(k, k + width))
                    items |= found - {None}
        names = ",".join(sorted(map(str, items)))
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(own), len(hit), len(items), bool(hit))
        assert row.items_sha256 == hashlib.sha256(names.encode()).hexdigest()


def test_odd_rows_and_empty_tables(odd_documents, no_documents, benchmark):
    assert benchmark_hits(odd_documents, benchmark).count() == 5
    assert benchmark_hits(no_documents, benchmark).count() == 0
    assert benchmark_hits(odd_documents, benchmark.limit(0)).where("contaminated").count() == 0
