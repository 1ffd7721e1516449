"""Test corpus reports against their reference SQL and through the CLI."""

import duckdb
import pytest

from tests.support import assert_same_rows
from touchledger.llm import queries, queries_sql
from touchledger.llm.__main__ import main


@pytest.fixture(scope="module")
def data_dir(small_dir, tmp_path_factory) -> str:
    """Path to the sample tables, with some rows duplicated with a new id, null id or null text."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for table, id_col, text_col in (
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ):
        from_clause = f"FROM '{small_dir}/{table}.parquet'"
        duckdb.sql(f"""
            {from_clause} UNION ALL
            SELECT * REPLACE (nullif({id_col} + 1000, 1003) AS {id_col}) {from_clause} WHERE {id_col} < 9 UNION ALL
            SELECT * REPLACE (NULL AS {text_col}) {from_clause} WHERE {id_col} < 3
        """).to_parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["archived_pages", "repeated_passages"],
)
def test_report_matches_reference_sql(spark, data_dir, report, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        assert_same_rows(
            report(spark, data_dir), connection.sql(statement).to_arrow_table()
        )


def test_cli_saves_report(spark, data_dir, tmp_path):
    main(["archived_pages", data_dir, str(tmp_path / "records")])
    saved_df = spark.read.parquet(str(tmp_path / "records"))
    assert saved_df.count() == queries.read_table(spark, data_dir, "pages").count()
