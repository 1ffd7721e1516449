"""Test that injected benchmark leaks are detected at the target recall with no false positives."""

import random
import re

import pyarrow as pa

from tests.llm.corpus import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_text,
    read_documents,
)
from touchledger.llm import queries
from touchledger.llm.decontamination import (
    BenchmarkBlock,
    LeakRule,
    drop_contaminated,
    mark_contaminated,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for pos in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        num_removed, num_added = rng.choice(((0, 1), (1, 0), (1, 1)))
        words[pos : pos + num_removed] = ["changed"] * num_added
    return " ".join(words)


def test_meets_recall_target_at_max_edits():
    rng = random.Random(1)
    items = [random_text(rng, rng.randint(10, 120)) for _ in range(200)]
    block = BenchmarkBlock(enumerate(items), LeakRule())
    source_ids = [*range(200)] * 4

    def measure_recall(transform) -> float:
        copies = (transform(items[source_id]) for source_id in source_ids)
        texts = [
            f"{random_text(rng, rng.randrange(40))} {copy} {random_text(rng, 9)}"
            for copy in copies
        ]
        leaks = block.search(pa.array(texts))
        assert all(source_ids[row] == item_id for row, item_id, _ in leaks)
        return len(leaks) / len(texts)

    assert measure_recall(lambda item: item) == 1
    assert (
        measure_recall(
            lambda item: apply_random_edits(rng, item, len(item.split()) // 10)
        )
        >= 0.95
    )
    assert (
        measure_recall(lambda item: re.sub(r"(\S+ \S+ \S+ )\S+", r"\1changed", item))
        == 0
    )


def test_detects_leaks_across_blocks_with_edge_case_rows(spark):
    rng = random.Random(2)
    short_text = "Alpha beta gamma, delta école zeta?"
    line = random_text(rng, 20)
    long_text = random_text(rng, 700)
    null_id_text = random_text(rng, 30)
    items = [
        (1, short_text),
        (1, short_text),
        (2, short_text),
        (3, f"{random_text(rng, 30)}\n{line}"),
        (4, long_text),
    ]
    items += [(5, None), (6, ""), (7, "One"), (None, null_id_text)]
    texts = [
        "ALPHA beta\ngamma delta (École) zeta",
        f"{random_text(rng, 120_000)} {line}",
        f"{long_text[: len(long_text) // 2]} {short_text}",
        null_id_text,
        "Alpha beta gamma,",
        "delta école zeta?",
    ]
    documents = [*enumerate(texts), (0, texts[0]), *edge_case_documents(rng)]
    docs = create_documents_df(spark, documents)
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    marked_rows = mark_contaminated(docs, benchmark_df, block_chars=300).collect()
    leaks = sorted(
        (row.doc_id, row.item_ids) for row in marked_rows if row.contaminated
    )
    assert leaks == [(0, [1, 2]), (0, [1, 2]), (1, [3]), (2, [1, 2, 4]), (3, [])]
    assert len(marked_rows) == len(documents)
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (
        docs.columns,
        len(documents) - len(leaks),
    )


def test_report_finds_all_exact_matches_and_only_real_overlaps(spark, medium_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    def extract_ngrams(text):
        words = text.split()
        return {tuple(words[i : i + 6]) for i in range(len(words) - 5)}

    benchmark_rows = queries.read_table(spark, medium_dir, "benchmark").collect()
    items = {item_id: normalize(text) for item_id, text in benchmark_rows}
    leaks_by_doc = dict(
        queries.benchmark_leaks(spark, medium_dir)
        .select("doc_id", "item_ids")
        .collect()
    )
    assert any(leaks_by_doc.values())
    for doc_id, text in read_documents(medium_dir):
        text = normalize(text)
        assert {item_id for item_id, item in items.items() if item in text} <= set(
            leaks_by_doc[doc_id]
        )
        assert all(
            extract_ngrams(items[item_id]) & extract_ngrams(text)
            for item_id in leaks_by_doc[doc_id]
        )


def test_handles_empty_tables(spark):
    benchmark_df = spark.createDataFrame([(1, "a b c d e")], BENCHMARK_SCHEMA)
    assert mark_contaminated(create_documents_df(spark, []), benchmark_df).count() == 0
    marked_df = mark_contaminated(
        create_documents_df(spark, [(1, "a b c d e")]), benchmark_df.limit(0)
    )
    assert row_multiset(marked_df, "contaminated", "fewest_edits") == {(False, None): 1}
