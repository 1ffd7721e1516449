"""Tests for repeated byte sequence removal against a brute-force count of all windows."""

import hashlib
import random
import re
from collections import Counter
from itertools import compress

import pytest

from tests.llm.corpus import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_documents,
)
from touchledger.llm import queries, suffixes
from touchledger.llm.suffixes import remove_repeated_bytes
from touchledger.operators.skew import lookup_join
from touchledger.session import settings


def expected_dedup_rows(documents, window_size: int) -> list[tuple]:
    def iter_windows(data):
        return (data[i : i + window_size] for i in range(len(data) - window_size + 1))

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(window for _, data in encoded for window in iter_windows(data))
    rows = []
    for doc_id, data in encoded:
        keep_mask = bytearray(b"\1" * len(data))
        for i, window in enumerate(iter_windows(data)):
            if counts[window] > 1:
                keep_mask[i : i + window_size] = bytes(window_size)
        span_count = len(re.findall(b"\0+", keep_mask))
        rows.append(
            (
                doc_id,
                len(data),
                keep_mask.count(0),
                span_count,
                bytes(compress(data, keep_mask)),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("size", "lane_rows"), [(400, 256), (400, 1), (37, 5), (5, 256)]
)
def test_byte_removal_matches_brute_force(spark, size, lane_rows):
    rng = random.Random(size)
    passage = "".join(rng.choices("abcdefgh ", k=3 * size))
    overlapping_texts = [
        random_text(rng, rng.randrange(20))
        + passage[start : start + length]
        + random_text(rng, 9)
        for start in rng.sample(range(size), 4)
        for length in (size - 1, size, size + 1, 2 * size)
    ]
    exact, too_short, repeated = (
        "".join(rng.choices("klmnop", k=k)) for k in (size, size - 1, size + 9)
    )
    texts = [
        *overlapping_texts,
        *(
            f"1{exact}2",
            f"3{exact}4",
            f"5{too_short}6",
            f"7{too_short}8",
            f"{repeated} and {repeated}",
        ),
        *("a" * size, "b" * (size + 1), "xyz" * 2000, f"<{'xyz' * size}"[: size + 1]),
        *(
            exact[::-1][: size // 2],
            exact[::-1][size // 2 :],
            exact[::-1],
            random_text(rng, 3000),
        ),
    ]
    documents = [*enumerate(texts), *edge_case_documents(rng)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = remove_repeated_bytes(
            create_documents_df(spark, documents), size, lane_rows
        )
    actual_df = result_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept_bytes"
    )
    assert row_multiset(actual_df) == Counter(expected_dedup_rows(documents, size))


def test_split_bucket_distinguishes_offsets_of_shared_substring(spark):
    # The shared substrings are too short to be removed, and have the same context at every offset.
    rng = random.Random(1)
    substrings = ["".join(rng.choices("abcdefgh", k=71)) for _ in range(60)]
    texts = [
        f"{pad * 20}{substring}{pad * 20}" for substring in substrings for pad in "xy"
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    assert set(
        row_multiset(
            remove_repeated_bytes(docs_df, min_bytes=80, lane_rows=1), "n_removed"
        )
    ) == {(0,)}


def test_windows_duplicated_within_a_task_skip_lookup_join(spark, monkeypatch):
    join_row_counts = []

    def spy_lookup_join(*args):
        joined_df = lookup_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(suffixes, "lookup_join", spy_lookup_join)
    passage = "".join(random.Random(2).choices("abcdefgh", k=120))
    docs_df = create_documents_df(spark, [(doc_id, passage) for doc_id in range(40)])
    result_df = remove_repeated_bytes(docs_df, min_bytes=80, lane_rows=8)
    assert row_multiset(result_df, "n_removed") == {(120,): 40}
    assert join_row_counts == [0]


def test_long_single_character_run_is_removed_as_one_span(spark):
    row = remove_repeated_bytes(
        create_documents_df(spark, [(1, f"<{'-' * 700_000}>")])
    ).first()
    assert [tuple(span) for span in row.removed_spans] == [(1, 700_001)]
    assert (row.kept_bytes, row.variant) == (b"<>", "extra")


def test_repeated_bytes_query_matches_brute_force(spark, small_dir):
    rows = expected_dedup_rows(read_documents(small_dir), 400)
    expected = Counter((*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in rows)
    assert row_multiset(queries.repeated_bytes(spark, small_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).count() == 0
