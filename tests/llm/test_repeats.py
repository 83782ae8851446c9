import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from lagcast.llm.bwt import repeated, transform
from lagcast.llm.repeats import remove_repeats


@pytest.mark.parametrize("shards", [1, 2, 3, 5])
def test_merged_transforms_find_all_repeats(shards):
    rng = random.Random(shards)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.choice([0, 3, 8, 9, 15, 30]))) for _ in range(60)]
    built = [transform(texts[k::shards], np.arange(k, 60, shards) << 32, 2, 4) for k in range(shards)]
    count = Counter(t[i: i + 8] for t in texts for i in range(len(t) - 7))
    expected = {(k << 32) + i for k, t in enumerate(texts) for i in range(len(t) - 7) if count[t[i: i + 8]] > 1}
    assert set(repeated(built, 4).tolist()) == expected


@pytest.mark.parametrize("length", [8, 40, 400])
def test_removal_matches_a_plain_search(corpus, texts, length):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(t[k: k + length] for t in raw.values() for k in range(len(t) - length + 1))
    rows = remove_repeats(corpus, length).collect()
    assert len(rows) == len(raw) and any(r.n_removed for r in rows)
    for row in rows:
        text = raw[row.doc_id]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if count[text[k: k + length]] > 1:
                gone[k: k + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), gone.sum(), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest() and bytes(row.kept) == kept


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    rows = remove_repeats(odd_documents, 8).collect()
    assert len(rows) == 5 and sorted(r.n_removed for r in rows) == [0, 0, 30, 30, 30]
    assert remove_repeats(no_documents).count() == 0
