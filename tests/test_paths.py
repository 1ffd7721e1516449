"""Test path reports on touch histories that trigger their optimizations."""

from random import Random

import pytest

from tests.support import assert_same_rows, run_sql, collect_tuples
from tests.tables import write_path_tables
from touchledger.queries import audiences, audiences_sql


@pytest.mark.usefixtures("tiny_slices")
def test_pruning_long_paths_preserves_frequent_sequences(spark, tmp_path):
    rng = Random(2)
    # Use long runs of a few channels so each path contains only some of the possible patterns.
    sequences = (rng.choices("abcde", k=rng.randint(5, 12)) for _ in range(30))
    paths = [
        ([c for c in seq for _ in range(rng.choice([1, 150]))], True)
        for seq in sequences
    ]
    data_dir = write_path_tables(tmp_path, paths)
    expected = run_sql(data_dir, audiences_sql.FREQUENT_CHANNEL_SEQUENCES)
    assert_same_rows(audiences.frequent_channel_sequences(spark, data_dir), expected)


def test_journeys_with_same_path_string_are_grouped(spark, tmp_path):
    journeys = [
        ["a", "a", "b"],
        ["a > b"],
        ["b", "a"],
        [None, "(none)"],
        [None],
        ["a", "b", "a"],
    ]
    data_dir = write_path_tables(tmp_path, [(channels, True) for channels in journeys])
    actual = collect_tuples(audiences.common_conversion_paths(spark, data_dir))
    assert sorted(actual) == [("(none)", 2, 2, 20), ("a > b", 2, 2, 20)]
