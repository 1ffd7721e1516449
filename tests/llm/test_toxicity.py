"""Tests for GRU gradients and toxicity scoring on unseen text."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_text,
)
from touchledger.llm import queries
from touchledger.llm.gru import AttentiveGru
from touchledger.llm.toxicity import fit_toxicity, score_toxicity, sample_training_docs

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = AttentiveGru.initial(rng, inputs=3, hidden=2).weights
    network = AttentiveGru(
        {name: rng.normal(size=weight.shape) for name, weight in weights.items()}
    )
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0, 1, 1, 0])
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    weight_gradients, input_gradients = network.gradients(inputs, mask, labels)

    def compute_perturbed_loss(values, index, delta):
        values[index] += delta
        logits = network.logits(inputs, mask)
        values[index] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    pairs = [
        (network.weights[name], gradient) for name, gradient in weight_gradients.items()
    ]
    for values, gradient in [*pairs, (inputs, input_gradients)]:
        for index in np.ndindex(values.shape):
            expected = (
                compute_perturbed_loss(values, index, 1e-6)
                - compute_perturbed_loss(values, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(expected, abs=1e-6)


def test_detects_unseen_insult_variant_at_end_of_long_text(spark):
    rng = random.Random(2)

    # "blorg" is a made-up insult.
    def make_toxic_text(suffix):
        return f"{random_text(rng, 20)} blorg{suffix} {random_text(rng, 20)}"

    texts = [
        make_toxic_text(random_text(rng, 1)) if i % 4 == 0 else random_text(rng, 60)
        for i in range(300)
    ] + [""]
    label_rows = [(i, int("blorg" in text)) for i, text in enumerate(texts)]
    labels_df = spark.createDataFrame(
        [*label_rows, (1, None), (None, 1), (2, 0), (999, 1)], LABEL_SCHEMA
    )
    model = fit_toxicity(
        create_documents_df(spark, list(enumerate(texts))), labels_df, steps=80
    )

    long_text = random_text(rng, 100_000)
    documents = [
        (1, f"{long_text} {make_toxic_text('ishness')}"),
        (2, long_text),
        *edge_case_documents(rng),
    ]
    scored = score_toxicity(
        create_documents_df(spark, documents, score=["x"] * len(documents)), model
    ).collect()
    assert len(scored) == len(documents)
    assert all(0 <= row.score <= 1 for row in scored)
    assert [row.doc_id for row in scored if row.score >= 0.3] == [1]


def test_training_sample_respects_document_and_byte_limits(spark):
    docs_df = create_documents_df(
        spark, [(i % 40, f"{i % 40:010}") for i in range(120)]
    )
    labels_df = spark.createDataFrame([(i, i % 2) for i in range(40)], LABEL_SCHEMA)
    assert (
        sample_training_docs(docs_df, labels_df, max_docs=7, max_bytes=1000).num_rows
        == 7
    )
    assert (
        sample_training_docs(docs_df, labels_df, max_docs=30, max_bytes=125).num_rows
        == 12
    )


def test_scores_are_zero_without_training_data(spark):
    docs_df = create_documents_df(spark, [(1, "text")])
    labels_df = spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    assert fit_toxicity(create_documents_df(spark, []), labels_df) is None
    assert row_multiset(
        score_toxicity(docs_df, fit_toxicity(docs_df, labels_df.limit(0))), "score"
    ) == {(0.0,): 1}


def test_toxicity_query_meets_held_out_auc_and_accuracy_thresholds(spark, medium_dir):
    report_df = queries.toxicity_scores(spark, medium_dir)
    rows = report_df.join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    toxic_scores, nontoxic_scores = (
        np.array([row.score for row in held_out_rows if row.toxic == y]) for y in (1, 0)
    )
    assert (toxic_scores[:, None] > nontoxic_scores).mean() >= 0.85
    assert np.mean([row.predicted == row.toxic for row in held_out_rows]) >= 0.9
