"""Test line deduplication against brute force, and edit distances against the standard DP table."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_documents,
)
from touchledger.llm import queries
from touchledger.llm.edit_distance import fewest_edits, within_edit_distance
from touchledger.llm.lines import remove_repeated_lines, without_repeated_lines
from touchledger.llm.rare_segments import LineGrid, rare_segment_members
from touchledger.sources.storage import ScratchDirectory


def edit_distance_last_row(pattern: str, text: str, anywhere: bool) -> list[int]:
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (pattern_char != text_char),
                )
            )
    return row


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(("", "a", "é")) + line[pos + rng.randint(0, 1) :]
    return line


def expected_dedup_rows(documents, max_edits: int, min_chars: int) -> list[tuple]:
    def is_blank(line):
        return not line.encode().strip()

    def enumerate_lines(doc_id, text):
        sort_key = math.inf if doc_id is None else doc_id
        return [
            ((sort_key, i), line)
            for i, line in enumerate(text.split("\n") if text else [])
        ]

    first_positions = {}
    for pos, line in sorted(
        pair for document in documents for pair in enumerate_lines(*document)
    ):
        first_positions.setdefault(line, pos)
    long_lines = [
        line
        for line in first_positions
        if len(line) >= min_chars and not is_blank(line)
    ]
    near_duplicates = {
        a
        for i, a in enumerate(long_lines)
        if any(within_edit_distance(a, b, max_edits) for b in long_lines[:i])
    }
    original_positions = {
        line: pos
        for line, pos in first_positions.items()
        if line not in near_duplicates
    }
    rows = []
    for doc_id, text in documents:
        doc_lines = enumerate_lines(doc_id, text)
        kept_lines = [
            line
            for pos, line in doc_lines
            if is_blank(line) or original_positions.get(line) == pos
        ]
        rows.append(
            (
                doc_id,
                len(doc_lines),
                len(doc_lines) - len(kept_lines),
                "\n".join(kept_lines),
            )
        )
    return rows


def test_bit_parallel_distances_match_dp_table():
    rng = random.Random(1)
    for _ in range(3000):
        original = "".join(rng.choices("abé", k=rng.randint(1, 18)))
        edited = apply_random_edits(rng, original, rng.randrange(9))
        distance = edit_distance_last_row(original, edited, anywhere=False)[-1]
        assert [within_edit_distance(original, edited, k) for k in range(6)] == [
            distance <= k for k in range(6)
        ]
        assert fewest_edits(original, edited) == min(
            edit_distance_last_row(original, edited, anywhere=True)
        )


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "lane_rows"), [(3, 32, 512), (2, 3, 4)]
)
def test_line_dedup_matches_brute_force(
    spark, tiny_slices, max_edits, min_chars, lane_rows
):
    rng = random.Random(max_edits)
    originals = [
        random_text(rng, 40)[: rng.choice((6, 31, 33, 47, 49, 64, 120))]
        for _ in range(150)
    ]
    lines = [
        apply_random_edits(rng, line, rng.randrange(5))
        for line in originals
        for _ in range(3)
    ]
    lines += [
        f"Posted in the gardening forum by {random_text(rng, 1)}" for _ in range(60)
    ]
    lines += ["", " " * 40, "Share this"] * 30
    rng.shuffle(lines)
    long_line = random_text(rng, 100_000)
    texts = ["\n".join(lines[i : i + 9]) for i in range(0, len(lines), 9)]
    documents = [
        *enumerate([*texts, long_line, f"x{long_line}y"]),
        *edge_case_documents(rng),
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, documents), max_edits, min_chars, lane_rows
    )
    actual = row_multiset(result_df, "doc_id", "n_lines", "n_removed", "kept_text")
    assert actual == Counter(expected_dedup_rows(documents, max_edits, min_chars))


@pytest.mark.parametrize("max_edits", [0, 1, 3, 6])
def test_similar_line_probes_a_selected_segment_for_any_counts(max_edits):
    rng = random.Random(max_edits)
    counts = np.random.default_rng(1).integers(50, size=1 << 20)
    for _ in range(400):
        line = random_text(rng, 40)[: rng.randint(2 * max_edits + 1, 45)]
        rarest_segments = LineGrid(pa.array([line]), max_edits).rarest(counts)
        probes = LineGrid(
            pa.array([apply_random_edits(rng, line, max_edits)]), max_edits
        ).probes()
        assert np.isin(rarest_segments, np.hstack(list(probes))).any()


def test_dedup_of_many_templated_lines_matches_brute_force(spark):
    rng = random.Random(5)
    lines = [
        f"Your parcel has left our depot, number {n}"
        for n in rng.sample(range(10**6), 250)
    ]
    lines += [
        f"{random_text(rng, 1)} wrote in the gardening forum: {random_text(rng, 1)}"
        for _ in range(250)
    ]
    lines += [
        apply_random_edits(rng, line, rng.randint(1, 5))
        for line in rng.sample(lines, 200)
    ]
    rng.shuffle(lines)
    documents = [*enumerate(lines), *edge_case_documents(rng)]
    result_df = remove_repeated_lines(
        create_documents_df(spark, documents), lane_rows=8
    )
    actual = row_multiset(result_df, "doc_id", "n_lines", "n_removed", "kept_text")
    assert actual == Counter(expected_dedup_rows(documents, 3, 32))


def test_templated_lines_generate_few_candidate_pairs(spark):
    rng, num_lines = random.Random(1), 5000
    texts = [
        f"Your parcel has left our depot, code {rng.randbytes(8).hex()}"
        for _ in range(num_lines)
    ]
    lines_df = spark.createDataFrame(
        pa.table({"line_id": range(num_lines), "line": texts})
    )
    with ScratchDirectory(spark, "test") as scratch:
        members = rare_segment_members(lines_df, lines_df, 3, scratch).collect()
    bucket_sizes = Counter(row.key for row in members)
    assert (
        sum(bucket_sizes[row.key] for row in members if row.asks) < num_lines**2 / 100
    )


def test_line_dedup_preserves_rows_and_columns(spark):
    docs = create_documents_df(spark, [(1, "a\nb\na"), (2, "b")])
    deduped_df = without_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    expected = {(1, "a\nb", "extra"): 1, (2, "", "extra"): 1}
    assert row_multiset(deduped_df, "doc_id", "text", "n_removed") == expected


def test_report_matches_brute_force(spark, small_dir):
    expected = Counter(expected_dedup_rows(read_documents(small_dir), 3, 32))
    assert row_multiset(queries.repeated_lines(spark, small_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).count() == 0
