import re
from collections import defaultdict

import pytest

from lagcast.llm.mixing import WEIGHTS, mix_sources


def expected_targets(sizes):
    """Deal the budget by weight and reshare what is above a source's limit until none is."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: WEIGHTS[k % 3] for k, s in enumerate(order)}
    budget, capped = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        left = budget - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            return capped | share
        capped |= {s: 2.0 * sizes[s] for s in over}


def test_sources_meet_their_targets(corpus, texts):
    rows = mix_sources(corpus).collect()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for row in rows:
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or ""))
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        largest[row.source] = max(largest[row.source], row.size)
    targets = expected_targets(sizes)
    for row in rows:
        assert row.target == pytest.approx(targets[row.source]) and row.source_size == sizes[row.source]
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= largest[source] / 2 + 1


def test_choice_does_not_depend_on_partitions(corpus):
    first = {(r.doc_id, r.copies) for r in mix_sources(corpus).collect()}
    assert first == {(r.doc_id, r.copies) for r in mix_sources(corpus.repartition(9)).collect()}


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    assert mix_sources(odd_documents).count() == 5 and mix_sources(no_documents).count() == 0
