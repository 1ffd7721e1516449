"""Test the corpus pipeline end to end, with cases injected for each stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import random_text
from touchledger.llm.queries import default_tokenizer


def write_corpus(folder, documents, benchmark_items) -> str:
    texts = pa.array([text for _, text in documents], pa.string())
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        "text": texts,
        "lang": pa.array(["xx"] * len(texts), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.nulls(len(texts), pa.int64()),
        "kept": texts,
        "ids": texts,
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    benchmark = {
        "item_id": pa.arange(0, len(benchmark_items)),
        "text": pa.array(benchmark_items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), folder / "benchmark.parquet")
    return str(folder)


def test_removes_injected_cases_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = random_text(rng, 40)
    long_text = random_text(rng, 20_000)
    clean_docs = {
        doc_id: random_text(rng, rng.randint(40, 200)) for doc_id in [*range(80), None]
    } | {80: long_text}
    unique_line = random_text(rng, 60)
    injected_docs = [
        *(
            (100, None),
            (101, "too short"),
            (102, random_text(rng, 90).replace(" ", " $$$ ")),
        ),
        (103, f"{clean_docs[0]}!\n{unique_line}"),
        *((104, f"{long_text} and a few more words"), (5, clean_docs[5])),
        (105, f"{random_text(rng, 50)} {benchmark_item}"),
    ]
    result_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, [*clean_docs.items(), *injected_docs], [benchmark_item]),
    )
    rows = result_df.collect()
    tokenizer = Tokenizer.from_file(default_tokenizer().removeprefix("file://"))
    assert {row.doc_id: tokenizer.decode(row.ids) for row in rows} == clean_docs | {
        103: unique_line
    }
    assert len(rows) == len(clean_docs) + 1
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in rows)


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).count() == 0
