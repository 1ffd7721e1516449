"""Tests for repeated passage removal against a brute-force index of all word windows."""

import hashlib
import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_documents,
    split_words,
)
from touchledger.llm import queries
from touchledger.llm.substrings import remove_repeated_passages


def expected_dedup_rows(documents, window: int) -> list[tuple]:
    def get_ngrams(words):
        return [
            b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]

    tokenized = [
        (math.inf if i is None else i, split_words(text)) for i, text in documents
    ]
    first_seen = {}
    for sort_key, words in sorted(tokenized, reverse=True):
        first_seen |= dict.fromkeys(get_ngrams(words), sort_key)
    rows = []
    for (doc_id, _), (sort_key, words) in zip(documents, tokenized):
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if first_seen[ngram] < sort_key
        ]
        removed_indices = {i + offset for i in starts for offset in range(window)}
        kept_bytes = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        rows.append((doc_id, len(words), len(removed_indices), kept_bytes.decode()))
    return rows


@pytest.mark.parametrize(("window", "lane_rows"), [(50, 256), (50, 2), (3, 4)])
def test_passage_removal_matches_brute_force(spark, tiny_slices, window, lane_rows):
    rng = random.Random(window)
    passage = random_text(rng, 140).split()
    overlapping_texts = [
        f"{random_text(rng, rng.randrange(30))} {'\n'.join(passage[start : start + length])} "
        + random_text(rng, rng.randrange(30))
        for start in range(0, 60, 7)
        for length in (49, 50, 51, 80)
    ]
    texts = [
        *overlapping_texts,
        *[" ".join(passage)] * 12,
        "la " * 3000,
        "la " * 60,
        random_text(rng, 90_000),
    ]
    rng.shuffle(texts)
    documents = [*enumerate(texts), *edge_case_documents(rng)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, documents), window, lane_rows
    )
    actual = row_multiset(result_df, "doc_id", "n_words", "n_removed", "kept_text")
    assert actual == Counter(expected_dedup_rows(documents, window))


def test_spans_are_maximal_and_other_columns_pass_through(spark):
    docs_df = create_documents_df(spark, [(1, "a b c d e"), (2, "x a b c d y c d e")])
    row = remove_repeated_passages(docs_df, window=3).where("doc_id = 2").first()
    assert [tuple(span) for span in row.removed_spans] == [(1, 5), (6, 9)]
    assert (row.kept_text, row.variant, row["odd.name"]) == ("x y", "extra", "extra")


def test_repeated_passages_query_matches_brute_force(spark, medium_dir):
    rows = expected_dedup_rows(read_documents(medium_dir), 50)
    expected = Counter(
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in rows
    )
    assert row_multiset(queries.repeated_passages(spark, medium_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).count() == 0
