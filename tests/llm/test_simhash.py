"""Test SimHash grouping against brute-force fingerprints and connected components."""

import random
from collections import Counter

import pytest
import xxhash

from tests.llm.corpus import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_documents,
    split_words,
)
from touchledger.llm import queries
from touchledger.llm.simhash import (
    Pigeonring,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)


def reference_simhash(text: str | None) -> int:
    words = [word.lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns) or "0",
        2,
    )


def connected_components(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    components, unvisited = [], set(fingerprints)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {
                other
                for other in unvisited
                if (node ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component += neighbours
        components.append(set(component))
    return components


def expected_groups(documents) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in documents]
    rows = []
    for group in connected_components({value for _, value in fingerprints}, 2):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        canonical_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        rows += [(*member, canonical_id) for member in members]
    return rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(1)
    base_words = random_text(rng, 700).split()
    edited_texts = [
        " ".join([*base_words[:i], "other", *base_words[i + 1 :]])
        for i in range(0, 700, 12)
    ]
    texts = [
        *edited_texts,
        "Two Words",
        "two words",
        "ÉA b c",
        "éa B C",
        "x y " * 40_000,
    ]
    return [
        *enumerate(texts + [random_text(rng, 30) for _ in range(30)]),
        *edge_case_documents(rng),
    ]


def test_groups_match_brute_force(spark, documents, tiny_slices):
    expected = Counter(
        (doc_id, to_signed_int64(value), canonical_id)
        for doc_id, value, canonical_id in expected_groups(documents)
    )
    assert (
        row_multiset(
            near_duplicate_groups(create_documents_df(spark, documents), bucket_rows=16)
        )
        == expected
    )


def test_keeps_one_row_per_group(spark, documents):
    docs = create_documents_df(spark, documents)
    deduped_df = drop_near_duplicates(docs)
    groups = connected_components({reference_simhash(text) for _, text in documents}, 2)
    ids = row_multiset(deduped_df, "doc_id")
    assert deduped_df.columns == docs.columns
    assert ids.total() == len(groups)
    assert set(ids) == {
        (canonical_id,) for _, _, canonical_id in expected_groups(documents)
    }


@pytest.mark.parametrize("distance", [1, 2, 3, 5])
def test_pigeonring_filter_has_no_false_negatives(distance):
    rng = random.Random(distance)
    pigeonring = Pigeonring(distance)
    chains_by_start = [
        pigeonring.chains(-1, start) for start in range(pigeonring.segments)
    ]
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(
            all(
                (flipped_bits & int(mask)).bit_count() <= threshold
                for mask, threshold in chains
            )
            for chains in chains_by_start
        )


def test_oversized_buckets_are_split_without_losing_links(spark):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [*range(0, 22, 2), 40, 41, 55, 62, 63]
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(variable_bits, 7))
        for _ in range(400)
    }
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint bigint"
    )
    groups = {}
    for node, root in link_fingerprints(
        fingerprints_df, max_distance=2, bucket_rows=12
    ).collect():
        groups.setdefault(root, set()).add(node % 2**64)
    expected = [
        group for group in connected_components(fingerprints, 2) if len(group) > 1
    ]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


def test_report_matches_brute_force(spark, small_dir):
    rows = expected_groups(read_documents(small_dir))
    expected = Counter(
        (doc_id, f"{value:016x}", canonical_id) for doc_id, value, canonical_id in rows
    )
    assert row_multiset(queries.simhash_groups(spark, small_dir)) == expected


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0
