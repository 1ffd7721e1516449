"""Toxicity scoring with a recurrent network trained on a bounded sample of labelled texts."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.documents import (
    KEY,
    chunked_udf,
    key_columns,
    sample_by_hash,
    text_or_empty,
)
from touchledger.llm.window_classifier import WindowClassifier
from touchledger.sources.storage import ScratchDirectory
from touchledger.workers import distribute_package


def sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> pa.Table:
    """Sample untruncated labelled texts in hash order, up to ``max_docs`` and ``max_bytes``.

    Labels other than 0 and 1 are ignored. A document with conflicting labels is treated as toxic.
    """
    doc_labels = (
        labels.select(F.col("doc_id").alias("doc"), F.col("toxic").cast("int"))
        .where(F.col("toxic").isin(0, 1))
        .groupBy("doc")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    sizes = texts.select(*KEY, F.octet_length("text").alias("size"))
    with ScratchDirectory(docs.sparkSession, "labelled") as scratch:
        labelled = scratch.store(sizes.distinct().join(doc_labels, "doc"))
        candidates = sample_by_hash(labelled, max_docs, labelled.count()).toArrow()

    fits_budget, remaining_bytes = [], max_bytes
    for size in candidates["size"].to_pylist():
        fits_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * fits_budget[-1]
    selected = docs.sparkSession.createDataFrame(
        candidates.filter(pa.array(fits_budget, pa.bool_()))
    )
    sample = texts.join(F.broadcast(selected), list(KEY)).distinct().toArrow()
    return sample.sort_by([(name, "ascending") for name in KEY]).select(
        ["text", "toxic"]
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 20_000,
    max_bytes: int = 16 << 20,
    steps: int = 240,
) -> WindowClassifier | None:
    """Train a classifier on at most ``max_docs`` documents and ``max_bytes`` of text.

    ``labels`` must have ``doc_id`` and ``toxic`` columns. Training is deterministic for the same
    inputs. Returns None if no labelled documents are sampled.
    """
    sample = sample_training_docs(docs, labels, max_docs, max_bytes)
    if not sample.num_rows:
        return None
    return WindowClassifier.fit(
        sample["text"].combine_chunks(), np.array(sample["toxic"]), steps
    )


def _score_texts(texts: pa.Array, model: Broadcast) -> pa.Array:
    return model.value.scores(texts)


def score_toxicity(docs: DataFrame, model: WindowClassifier | None) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1: the maximum over the text's overlapping windows.

    The score depends only on the text, so duplicate rows score the same and other columns may be
    null. An existing ``score`` column is replaced. Null or empty text is scored as one empty window.
    If ``model`` is None, for example because nothing was labelled, every score is 0.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    distribute_package(docs.sparkSession)
    score_fn = partial(
        _score_texts, model=docs.sparkSession.sparkContext.broadcast(model)
    )
    return docs.withColumn("score", chunked_udf(score_fn, "double")(text_or_empty()))
