import re

import pytest

from lagcast.llm import ngram_join
from lagcast.llm.components import components
from lagcast.llm.ngram_join import similar_documents


def expected(texts, width, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k: k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()
    group, links = {i: i for i in sets}, dict.fromkeys(sets, 0)

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
                links[i] += 1
                links[j] += 1
    return {i: (len(sets[i]), root(i), links[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_groups_match_all_pairs(corpus, texts, width, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(corpus, width, percent).collect()}
    assert got == expected(texts, width, percent)


@pytest.mark.parametrize("block", [3, 500])
def test_links_inside_a_group_of_near_copies_are_all_counted(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    words = [f"w{k}" for k in range(60)]
    texts = {i: " ".join(words[: 60 - i]) for i in range(12)} | {20: " ".join(words), 21: " ".join(words), 30: "apart"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_documents(rows, 3, 90).collect()}
    assert got == expected(texts, 3, 90) and got[0][2] == 7


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    rows = similar_documents(odd_documents).collect()
    assert len(rows) == 5 and {r.component_id for r in rows} == {None, 5, 6}
    assert sorted(r.n_links for r in rows) == [0, 0, 0, 1, 1]
    assert similar_documents(no_documents).count() == 0


def test_lists_with_one_member_are_not_kept(spark, monkeypatch):
    kept, save = [], ngram_join.saved

    def counted(df, name):
        out = save(df, name)
        if "gram" in out.columns:
            kept.append(out.count())
        return out

    monkeypatch.setattr(ngram_join, "saved", counted)
    # Made-up texts that have no word in common.
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(30))) for i in range(8)], "doc_id long, text string")
    assert {r.n_links for r in similar_documents(docs).collect()} == {0}
    assert kept and not any(kept)
