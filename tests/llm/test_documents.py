"""Test that joining findings to documents returns the correct rows with minimal shuffling."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import row_multiset, create_documents_df, edge_case_documents
from touchledger.llm import documents
from touchledger.session import settings
from touchledger.sources.storage import stage_as_parquet


@pytest.fixture
def docs(spark):
    """Edge-case rows staged as Parquet, mostly duplicates of one row, with auto-broadcast disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield stage_as_parquet(
            create_documents_df(
                spark, edge_case_documents(random.Random(1)) + [(None, None)] * 300
            )
        )


def test_unselected_text_column_is_not_shuffled(docs, capsys):
    findings_df = stage_as_parquet(docs.select(*documents.key_columns()).distinct())
    joined_df, findings_col = documents.join_findings(docs, findings_df, "left")
    assert joined_df.columns == [*docs.columns, findings_col]
    assert row_multiset(
        joined_df.where(joined_df[findings_col].isNotNull()), "doc_id"
    ) == row_multiset(docs, "doc_id")

    joined_df.select("doc_id", findings_col).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert len(exchange_inputs) == 2
    assert not any("text" in columns for columns in exchange_inputs)


def test_duplicate_rows_are_dropped_before_single_shuffle(docs, capsys):
    selected_df = docs.where("doc_id IS NULL OR doc_id > 9005")
    deduped_df = documents.select_one_row_per_key(
        docs, stage_as_parquet(selected_df.select(*documents.key_columns()))
    )
    deduped_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)

    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(
        set(row_multiset(selected_df, "doc_id", "text"))
    )
