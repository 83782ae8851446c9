import hashlib

import numpy as np
import pyarrow as pa

from lagcast.llm.digests import byte_pairs, features, fingerprint_documents, fingerprints, likeness


def test_edited_texts_and_likeness(corpus, texts):
    rows = {r.doc_id: r for r in fingerprint_documents(corpus).collect()}
    order = sorted(texts)
    assert sorted(rows) == order
    long_edits = []
    for k, doc_id in enumerate(order):
        own, following = texts[doc_id] or "", texts[order[(k + 1) % len(order)]] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        row = rows[doc_id]
        assert row.n_chars == len(own) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        if own == following or own == edited:
            assert (row.near_next if own == following else row.near_edited) == 1
        if len(own) > 1000 and len(set(own)) > 5 and following[:half] != own[-half:]:
            long_edits.append(row.near_edited)
    assert 0.3 < sum(long_edits) / len(long_edits) < 0.8
    by_text = {}
    for doc_id, row in rows.items():
        assert by_text.setdefault(texts[doc_id] or "", row.fingerprint) == row.fingerprint


def test_texts_that_repeat_with_a_short_period_have_features():
    texts = pa.array(["a" * 1000, "", "b" * 1000, "buy now " * 40, "a" * 127, "a"], pa.large_string())
    information = np.full(1 << 16, 128)
    assert (np.diff(features(texts, information)[1]) > 0).tolist() == [True, False, True, True, True, True]
    a, _, b, *_ = fingerprints(texts, information)
    assert likeness(a, b) < 0.1 and likeness(a, a) == 1
    assert not len(features(pa.array([""], pa.large_string()), information)[0])


def test_saved_byte_pairs_make_fingerprints_of_different_tables_comparable(corpus, tmp_path):
    path = str(tmp_path / "pairs")
    byte_pairs(corpus).write.parquet(path)
    every = {r.doc_id: r.fingerprint for r in fingerprint_documents(corpus).collect()}
    part = fingerprint_documents(corpus.where("doc_id >= 90"), corpus.sparkSession.read.parquet(path)).collect()
    assert part and all(r.fingerprint == every[r.doc_id] for r in part)


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    assert fingerprint_documents(odd_documents).count() == 5 and fingerprint_documents(no_documents).count() == 0
