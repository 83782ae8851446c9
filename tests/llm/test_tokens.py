import os
import tempfile
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lagcast.llm import idcoder
from lagcast.llm.tokens import TextEncoder, read_token_sums, read_tokens, vocabulary_text, write_tokens


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_text()


@pytest.mark.parametrize("size", [0, 1, 7, 300])
@pytest.mark.parametrize("largest", [1, 2, 60, 2**32])
def test_coded_ids_come_back(size, largest):
    ids = np.random.default_rng(size).integers(0, largest, size)
    assert np.array_equal(idcoder.decode(idcoder.encode(ids, block=16)), ids)


def test_a_damaged_block_is_noticed():
    coded = bytearray(idcoder.encode(np.arange(500) % 37, block=100))
    coded[-9] ^= 255
    with pytest.raises(ValueError):
        idcoder.decode(bytes(coded))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab'sé1 .,_\n\t\r\x0b\x1c\x85\xa0 　 ÀÉ😀|<>endoftx")), max_size=40), min_size=1))
def test_pieces_give_the_ids_of_whole_texts(texts):
    import pyarrow as pa

    global encoder
    if "encoder" not in globals():
        encoder = TextEncoder(vocabulary_text())
    ids, lengths = encoder.encode(pa.array(texts, pa.string()), 2)
    expected = [encoder.tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert lengths.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]


def test_written_files_hold_every_document_in_order(spark, corpus, texts, vocabulary):
    from tokenizers import Tokenizer

    plain, path = Tokenizer.from_str(vocabulary), os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tokens")
    write_tokens(corpus, vocabulary, path, segment=500)
    ids, sums = ({r.doc_id: r for r in read(spark, path).collect()} for read in (read_tokens, read_token_sums))
    assert sorted(ids) == sorted(texts)
    start = 0
    for doc_id in sorted(texts):
        expected = plain.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert ids[doc_id].ids == expected and ids[doc_id].start == sums[doc_id].start == start
        assert sums[doc_id].ids_crc32 == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents, vocabulary):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_tokens(odd_documents, vocabulary, folder + "/odd")
    write_tokens(no_documents, vocabulary, folder + "/none")
    assert read_tokens(spark, folder + "/odd").count() == 5 and read_tokens(spark, folder + "/none").count() == 0


def test_texts_that_collide_under_polynomial_hashes_keep_their_own_ids():
    import pyarrow as pa

    one = "a"  # the Thue-Morse sequence and its complement
    while len(one) < 1024:
        one += one.translate(str.maketrans("ab", "ba"))
    both = [one, one.translate(str.maketrans("ab", "ba")), " " + one[:20], " " + one[20:40]]
    encoder = TextEncoder(vocabulary_text())
    for _ in range(2):
        ids, lengths = encoder.encode(pa.array(both, pa.string()), 2)
        for text, part in zip(both, np.split(ids, np.cumsum(lengths)[:-1])):
            assert part.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids + [2]


def test_only_the_merges_run_for_new_words():
    import pyarrow as pa

    texts = ["One morning\nthe été began, nine times", "\nÀ demain ×two ÷ three don't\n\nstop"]
    encoder, searched = TextEncoder(vocabulary_text()), []
    library = encoder._library
    encoder._library = lambda pieces: searched.extend(pieces) or library(pieces)
    ids, _ = encoder.encode(pa.array(texts), 2)
    assert ids.tolist() == [i for t in texts for i in encoder.tokenizer.encode(t, add_special_tokens=False).ids + [2]]
    searched = b"".join(searched).decode()
    assert "×two" in searched and not any(word in searched for word in ("morning", "the", "été", "demain"))
