"""Tests for text chunking and word splitting."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tillcast.llm import texts


@given(st.lists(st.none() | st.text("abAB é É\n\t\0 🙂", max_size=30), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(rows):
    result = texts.split_words(
        pa.array(rows, pa.string()), texts.whitespace_ascii_case_rule
    )
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", (row or "").encode().lower()) for row in rows
    ]
    assert result.sizes().tolist() == [len(row) for row in expected]
    all_words = [word for row in expected for word in row]
    assert (
        len(set(zip(all_words, result.hashes)))
        == len(set(all_words))
        == len(set(result.hashes))
    )


def test_word_hash_is_independent_of_surrounding_text():
    isolated, in_context = (
        texts.split_words(pa.array([t]), texts.alphanumeric_rule)
        for t in ("Über", "x" * 5000 + ", über!")
    )
    assert isolated.hashes[0] == in_context.hashes[1]


def test_long_patterned_words_have_no_hash_collisions():
    thue_morse, complement = (
        "".join(letters[n.bit_count() % 2] for n in range(1024))
        for letters in ("ab", "ba")
    )
    edge_cases = ["c" * size for size in (63, 64, 65)]
    rows = [
        " ".join([thue_morse, complement, *edge_cases]),
        (" " * 99).join([thue_morse.upper(), complement, *edge_cases, ""]),
    ]
    hashes = texts.split_words(pa.array(rows), texts.whitespace_rule).hashes.tolist()
    assert len(set(hashes)) == 5 and hashes[:5] == hashes[5:]


def test_stem_hashes_ignore_suffixes():
    stems = texts.split_words(
        pa.array(["idiots idiotic idiom idio"]), texts.alphanumeric_rule, 5
    ).hashes
    assert stems[0] == stems[1] and len(set(stems)) == 3


def test_chunks_contain_each_text_once_without_splitting_it():
    rows = pa.array(["a" * 500, None, "b" * 5000, "", "c"] * 4)
    slices = texts.chunk_slices(rows, 1000)
    assert (
        len(slices) > 3 and pa.concat_arrays([rows[chunk] for chunk in slices]) == rows
    )


def test_split_words_tolerates_invalid_utf8():
    # The malformed text is synthetic test data.
    assert texts.split_words(
        pa.array([b"ok \xff\xc3"]).view(pa.string()), texts.whitespace_rule
    ).sizes() == [2]
