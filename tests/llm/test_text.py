import numpy as np
import pytest

from lagcast.llm.ngram_join import similar_documents
from lagcast.llm.text import prefix_sums, range_hash


def alternating(a: str, b: str, size: int) -> tuple[str, str]:
    """Two different texts whose polynomial hashes modulo a power of two agree for any base."""
    while len(a) < size:
        a, b = a + b, b + a
    return a, b


def hashed(text: str, start: int = 0, end: int | None = None) -> int:
    data = np.frombuffer(text.encode(), np.uint8)
    return int(range_hash(prefix_sums(data), np.array([start]), np.array([len(data) if end is None else end]))[0])


@pytest.mark.parametrize("parts", [("a", "b"), ("xyz", "q r"), ("\0", "\x7f")])
def test_texts_of_two_alternating_patterns_have_their_own_hashes(parts):
    one, two = alternating(*parts, 2048)
    assert hashed(one) != hashed(two)


def test_equal_bytes_hash_alike_anywhere():
    word = "répété-" * 40
    text = "x" * 5000 + word + "y" * 70000 + word
    data, size = text.encode(), len(word.encode())
    starts = np.array([5000, len(data) - size])
    hashes = range_hash(prefix_sums(np.frombuffer(data, np.uint8)), starts, starts + size)
    assert hashes[0] == hashes[1] == hashed(word)
    assert hashed(text, 3, 3) == hashed("", 0, 0)


def test_long_words_of_two_alternating_patterns_are_not_near_duplicates(spark):
    one, two = alternating("a", "b", 2048)
    rows = spark.createDataFrame([(1, one), (2, two), (3, one)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_documents(rows).collect()} == {1: 1, 2: 2, 3: 1}
