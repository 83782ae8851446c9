import re

import pytest

from lagcast.llm.licenses import BASE_PHRASES, evaluate, license_scan, postfix


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_base_phrases_match_a_word_by_word_search(corpus, texts):
    for row in license_scan(corpus).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[row.doc_id]))
        places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
                  if words[i: i + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(words) and row.n_base == len(places)
        assert row.first_word == min((i for i, _ in places), default=None)
        assert row.last_word == max((i for i, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_operators_bind_with_and_or_in_that_order():
    assert postfix("MIT OR GPL-2.0-only WITH Classpath-exception-2.0 AND (ISC OR Zlib)") == [
        "mit", "gpl-2.0-only", "classpath-exception-2.0", "with", "isc", "zlib", "or", "and", "or"]


@pytest.mark.parametrize("expression, labels, level", [
    ("MIT OR GPL-3.0-only", {"mit"}, 0.2), ("MIT AND GPL-3.0-only", {"mit", "gpl-3.0-only"}, 0.7),
    ("GPL-2.0-only WITH Classpath-exception-2.0 */", {"gpl-2.0-only"}, 0.5), ("", set(), 0.0), ("OR )", set(), 0.0),
    ("(MIT", {"mit"}, 0.2), ("MIT AND", {"mit"}, 0.2), ("Own-1.0", {"own-1.0"}, 0.9),
    ("MIT OR (", {"mit"}, 0.2), ("MIT OR ()", {"mit"}, 0.2), ("MIT AND (ISC OR ((", {"mit", "isc"}, 0.2), ("((", set(), 0.0)])
def test_expressions_evaluate(expression, labels, level):
    found = evaluate(expression)
    assert found[0] == labels and found[1] == pytest.approx(level)


def test_identifier_tag_is_read_and_odd_rows_have_a_result(spark, odd_documents, no_documents):
    tagged = spark.createDataFrame([(1, "# SPDX-License-Identifier: (MIT OR AGPL-3.0-only)\ncode")], "doc_id long, text string")
    assert license_scan(tagged).first().labels == "mit"
    assert license_scan(odd_documents).count() == 5 and license_scan(no_documents).count() == 0
