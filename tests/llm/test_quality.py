"""Test text statistics against naive counts, and outlier filtering on injected junk and labels."""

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
    split_words,
)
from touchledger.llm import queries
from touchledger.llm.quality import assess_quality, drop_low_quality
from touchledger.llm.robust_covariance import RobustCovariance, chi_square_quantile
from touchledger.llm.text_statistics import count_statistics
from touchledger.sources.storage import ScratchDirectory

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts_of(text: str | None) -> tuple[int, ...]:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    word_chars = len(b"".join(words).decode())
    return (
        len(words),
        word_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def expected_base_rule_results(documents) -> Counter:
    rows = ((doc_id, *counts_of(text)) for doc_id, text in documents)
    return Counter((*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in rows)


def test_statistics_match_naive_counts():
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "a b ",
        "é|",
        "\n",
        "\n",
        "\r\n",
        " ",
        "\x0b",
        "\x1f",
        "\xa0",
        "<#>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    for batch in (texts, [""], ["a b c d", "a b c d e", "a b c d e"]):
        stats = count_statistics(pa.array(batch))
        assert list(zip(*(stats[name] for name in COUNT_COLUMNS))) == list(
            map(counts_of, batch)
        )


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)


def test_robust_estimate_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    clean = rng.multivariate_normal([5, -2], covariance, 6000)
    contaminated = np.vstack([clean[:4000], rng.normal([12, -9], 0.5, (2000, 2))])
    x, y = np.vstack([clean, contaminated]).T
    columns = {"cohort": np.repeat(["clean", "spoilt"], 6000), "x": x, "y": y}
    with ScratchDirectory(spark, "test") as scratch:
        points_df = scratch.store(spark.createDataFrame(pa.table(columns)))
        models_df = RobustCovariance({"x": 0.01, "y": 0.01}, tolerance=0.002).fit(
            points_df, scratch
        )
        models = {row.cohort: row for row in models_df.collect()}
    for model in models.values():
        np.testing.assert_allclose(model.centre, [5, -2], atol=0.1)
    whitener = np.reshape(models["clean"].whitener, (2, 2))
    np.testing.assert_allclose(
        np.linalg.inv(whitener.T @ whitener), covariance, atol=0.12
    )


def test_outliers_are_detected_per_source(spark, tiny_slices):
    rng = random.Random(2)
    prose = [random_text(rng, rng.randint(30, 300)) for _ in range(80)] + [
        random_text(rng, 100_000)
    ]
    tables = [
        random_text(rng, rng.randint(30, 300)).replace(" ", " | ") for _ in range(80)
    ]
    uppercase_text = random_text(rng, 100).upper()
    # Duplicates of one junk text outnumber the blog's prose; the last two rows have a null source.
    texts = [
        *prose,
        *tables[:60],
        *tables[60:],
        *[uppercase_text] * 150,
        prose[0],
        uppercase_text,
    ]
    sources = ["blog"] * 81 + ["tables"] * 60 + ["blog"] * 170 + [None] * 2
    docs = create_documents_df(
        spark, list(enumerate(texts)), source=sources, lang=["xx"] * len(texts)
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(141), 311]


def test_small_edge_case_corpus_uses_base_rules_only(spark):
    documents = edge_case_documents(random.Random(3))
    nulls = [None] * len(documents)
    quality_df = assess_quality(
        create_documents_df(spark, documents, lang=nulls, source=nulls)
    )
    assert row_multiset(
        quality_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == expected_base_rule_results(documents)
    assert set(
        row_multiset(quality_df.selectExpr("kept != base_failed", "distance"))
    ) == {(True, None)}


def test_report_has_exact_counts_and_agrees_with_labels(spark, medium_dir):
    report_df = queries.quality_verdicts(spark, medium_dir)
    expected = expected_base_rule_results(read_documents(medium_dir))
    assert row_multiset(report_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    labelled_df = report_df.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(
        labelled_df.where("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_empty_input_returns_no_rows(spark):
    assert (
        assess_quality(create_documents_df(spark, [], lang=[], source=[])).count() == 0
    )


def test_uses_single_cohort_without_lang_and_source_columns(spark):
    rng = random.Random(7)
    texts = [random_text(rng, 90 + n) for n in range(70)] + [
        random_text(rng, 120).replace(" ", " $$$ ")
    ]
    filtered_df = drop_low_quality(
        create_documents_df(spark, list(enumerate(texts))).select("doc_id", "text")
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(70))
