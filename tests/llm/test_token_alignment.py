"""Tests for tokenizer alignment against a pure-Python reference that aligns whole texts by token bytes."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, count, product

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    tokenizer_edge_case_texts,
    documents,
    sorted_tuples,
    edge_case_texts,
)
from tests.support import make_df
from tillcast.llm import queries, subwords, token_alignment
from tillcast.llm.token_spans import refine_end_offsets


@cache
def load_tokenizer_definitions() -> list[bytes]:
    return [
        subwords.read_tokenizer_file(name)
        for name in (queries.BYTE_LEVEL_TOKENIZER, queries.PIECE_TOKENIZER)
    ]


def reference_groups(texts) -> list[list[tuple[list[int], list[int]]]]:
    tok_a = Tokenizer.from_buffer(load_tokenizer_definitions()[0])
    tok_b = SentencePieceProcessor(model_proto=load_tokenizer_definitions()[1])
    tok_a.encode_special_tokens = True
    extra_code_points = count(256)
    char_to_byte = {
        chr(n if chr(n).isprintable() and n != 32 else next(extra_code_points)): n
        for n in range(256)
    }

    def get_piece_bytes(piece_id: int) -> bytes:
        piece = tok_b.id_to_piece(piece_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tok_b.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str) -> list[tuple[list[int], list[int]]]:
        ids = tok_a.encode(f" {text}", add_special_tokens=False).ids, tok_b.encode(text)
        token_bytes = [
            bytes(map(char_to_byte.get, tok_a.id_to_token(n))) for n in ids[0]
        ], list(map(get_piece_bytes, ids[1]))
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            return []
        end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
        shared_ends = set(end_offsets[0]) & set(end_offsets[1])
        boundaries = [
            [0, *(n + 1 for n, end in enumerate(side) if end in shared_ends)]
            for side in end_offsets
        ]
        return list(
            zip(
                *(
                    [side[i:j] for i, j in zip(bounds, bounds[1:])]
                    for side, bounds in zip(ids, boundaries)
                )
            )
        )

    return [align_text(text) if text else [] for text in texts]


def reference_links(groups) -> Counter:
    links = Counter()
    for a_ids, b_ids in groups:
        for (a_id, a_count), (b_id, b_count) in product(
            Counter(a_ids).items(), Counter(b_ids).items()
        ):
            links[a_id, b_id] += a_count * b_count
    return links


def reference_support(alignments) -> list[tuple]:
    links_per_doc = list(map(reference_links, alignments))
    doc_freq = Counter(pair for doc_links in links_per_doc for pair in doc_links)
    max_doc_freq = Counter()
    for (a_id, _), n in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], n)
    return [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            doc_links.total(),
            sum(
                n
                for pair, n in doc_links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(n * doc_freq[pair] for pair, n in doc_links.items()),
        )
        for groups, doc_links in zip(alignments, links_per_doc)
    ]


def format_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


@pytest.fixture(scope="module")
def odd(spark):
    rows = [*edge_case_texts(), *enumerate(tokenizer_edge_case_texts(1_500))]
    doc_ids, texts = zip(*rows)
    return (
        token_alignment.align_texts(
            documents(spark, rows), *load_tokenizer_definitions()
        ),
        doc_ids,
        reference_groups(texts),
    )


def test_end_offsets_within_multibyte_character_use_token_byte_lengths():
    # One letter, a four-byte character split across three tokens, then two more letters.
    byte_lengths = np.array([1, 2, 1, 1, 2])
    span_on_all_tokens = np.array([(0, 1), (1, 5), (1, 5), (1, 5), (5, 7)])
    span_on_last_token = np.array([(0, 1), (1, 1), (1, 1), (1, 5), (5, 7)])
    for offsets in (span_on_all_tokens, span_on_last_token):
        assert refine_end_offsets(offsets, byte_lengths).tolist() == [1, 3, 4, 5, 7]


def test_token_groups_match_reference_on_edge_case_documents(odd):
    aligned_df, doc_ids, expected = odd
    columns = token_alignment.token_groups("alignment"), token_alignment.groups_as_text(
        "alignment"
    )
    actual = [
        (n, list(map(tuple, groups)), text)
        for n, groups, text in aligned_df.select("doc_id", *columns).collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        zip(doc_ids, expected, map(format_groups, expected))
    )
    # Two null texts, the empty text, and the text containing U+2581, which tokenizer B treats as a space.
    assert expected.count([]) == 4


@pytest.mark.parametrize(
    "broadcast_pairs", [0, 300, token_alignment.MAX_BROADCAST_PAIRS]
)
def test_link_support_is_independent_of_broadcast_limit(odd, broadcast_pairs):
    aligned_df, doc_ids, expected = odd
    counts_df = token_alignment.link_counts(aligned_df)
    assert (
        counts_df.where(token_alignment._is_common(counts_df, broadcast_pairs)).count()
        <= broadcast_pairs
    )
    actual = (
        token_alignment.link_support(aligned_df, counts_df, broadcast_pairs)
        .drop("row_no")
        .collect()
    )
    assert sorted_tuples(actual) == sorted_tuples(
        (n, *row) for n, row in zip(doc_ids, reference_support(expected))
    )


def test_counts_large_group_without_exploding_links_and_marks_all_ties_as_best(spark):
    codes = np.repeat([2 * 7, 2 * 8 + 1, 2 * 9 + 1], 200_000).astype("<u4")
    aligned_df = make_df(
        spark,
        "row_no bigint, doc_id bigint, alignment binary",
        [(0, 1, codes.tobytes())],
    )
    counts_df = token_alignment.link_counts(aligned_df)
    assert sorted(counts_df.collect()) == [(7, 8, 1, True), (7, 9, 1, True)]
    n_links = 200_000 * 400_000
    assert token_alignment.link_support(aligned_df, counts_df).collect() == [
        (0, 1, 200_000, 400_000, 1, *[n_links] * 3)
    ]


def test_link_support_is_zero_when_no_text_has_aligned_tokens(spark):
    aligned_df = token_alignment.align_texts(
        documents(spark, [(1, None), (2, "▁")]), *load_tokenizer_definitions()
    )
    result_df = token_alignment.link_support(
        aligned_df, token_alignment.link_counts(aligned_df)
    ).drop("row_no")
    assert sorted(result_df.collect()) == [(1, *[0] * 6), (2, *[0] * 6)]
    columns = token_alignment.token_groups("alignment"), token_alignment.groups_as_text(
        "alignment"
    )
    assert aligned_df.select(*columns).collect() == [([], "")] * 2


def test_alignment_matches_reference_on_sample_documents(spark, small_dir):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    alignments = reference_groups(docs.text.fillna(""))
    digests = [
        hashlib.sha256(format_groups(groups).encode()).hexdigest() if groups else ""
        for groups in alignments
    ]
    expected = [
        (n, *row, digest)
        for n, row, digest in zip(docs.doc_id, reference_support(alignments), digests)
    ]
    assert sorted(queries.tokenizer_alignment(spark, small_dir).collect()) == sorted(
        expected
    )
