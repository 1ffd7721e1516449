"""Test that no rows are lost or duplicated when tasks fail partway through and are retried."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.llm.corpus import (
    row_multiset,
    create_documents_df,
    edge_case_documents,
    random_text,
)
from touchledger.llm import lines, simhash, substrings, warc
from touchledger.sources.storage import stage_as_parquet, new_work_dir


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it yields one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("a failure that is made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def archived(docs: DataFrame) -> DataFrame:
    archive_dir = new_work_dir(docs.sparkSession, "archives")
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "'https://example.org/' AS url", "text AS html"
    )
    return warc.read_records(warc.write_archives(pages_df, archive_dir), archive_dir)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    passages = [random_text(rng, 70) for _ in range(12)]
    texts = [
        "\n".join(rng.choices(passages, k=2)) + "!" * rng.randrange(2)
        for _ in range(90)
    ]
    return stage_as_parquet(
        create_documents_df(
            spark, [*enumerate(texts), *edge_case_documents(rng)]
        ).select("doc_id", "text")
    )


@pytest.mark.parametrize(
    "job",
    [
        archived,
        lines.remove_repeated_lines,
        simhash.near_duplicate_groups,
        substrings.remove_repeated_passages,
    ],
)
def test_task_retries_do_not_change_results(docs, job):
    def run_job(df: DataFrame):
        return row_multiset(job(df).selectExpr("to_json(struct(*)) AS row"))

    assert run_job(inject_task_failures(docs)) == run_job(docs)
