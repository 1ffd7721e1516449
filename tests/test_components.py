"""Tests for connected components and the underlying batching and scratch storage."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from tests.support import SimulatedJobFailure, stop
from touchledger.operators.components import connected_components
from touchledger.sources.storage import ScratchDirectory
from touchledger.workers import rebatch


@pytest.mark.usefixtures("tiny_slices")
def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain = random.Random(1).sample(range(-500, 500), 1000)
    star = [2**62, *range(1000, 1600)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], neighbor) for neighbor in star),
        (7000, None),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), block_edges=100
    )
    components = {}
    for node, root in result_df.collect():
        components.setdefault(root, []).append(node)
    assert sorted(map(sorted, components.values())) == [sorted(chain), sorted(star)]


def test_rebatch_yields_fixed_size_batches_and_remainder():
    batches = (pa.record_batch({"n": pa.arange(0, size)}) for size in (2, 0, 9, 1, 1))
    assert [batch.num_rows for batch in rebatch(batches, 4)] == [4, 4, 4, 1]


def test_scratch_directory_deletes_intermediates_and_retains_results_on_failure(spark):
    with pytest.raises(SimulatedJobFailure), ScratchDirectory(spark, "test") as scratch:
        intermediate_df = scratch.store(spark.range(5))
        result_df = scratch.keep(intermediate_df.where("id < 2"))
        stop()
    assert result_df.count() == 2
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_df.inputFiles()
    )
