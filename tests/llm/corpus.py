"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "_result",
    "start",
    "end",
    "spans",
    "count",
    "n_removed",
    "n_words",
)
SYLLABLES = "ka lo mi ten ur za vi é ßo an or ne su pra 字 gh il".split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of random words, some with non-ASCII characters."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_documents(rng: random.Random, num_words: int = 90) -> list[Document]:
    """Return null ids and texts, empty and blank texts, duplicate rows and an id with two texts."""
    shared_text = random_text(rng, num_words)
    duplicate_text = random_text(rng, num_words)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "no\xa0break\x00here \x1f \U0001f600"),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, shared_text),
        (9007, random_text(rng, num_words)),
        (None, shared_text),
        (None, random_text(rng, num_words)),
        (None, None),
        (-5, random_text(rng, num_words).replace(" ", "\n\t", 3)),
    ]


def create_documents_df(
    spark: SparkSession, documents: list[Document], **columns: list
) -> DataFrame:
    """Create a three-partition DataFrame of documents, with extra columns to catch name collisions."""
    arrays = {
        "doc_id": pa.array([doc_id for doc_id, _ in documents], pa.int64()),
        "text": pa.array([text for _, text in documents], pa.string()),
    }
    extra_columns = (
        dict.fromkeys((*CONFLICTING_COLUMNS, "odd.name"), ["extra"] * len(documents))
        | columns
    )
    arrays |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def read_documents(data_dir: str) -> list[Document]:
    """Read the ``documents`` table in ``data_dir`` as ``(doc_id, text)`` tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return list(zip(table["doc_id"], table["text"]))


def split_words(text: str | None) -> list[bytes]:
    """Split the UTF-8 encoded text on ASCII whitespace."""
    return (text or "").encode().split()


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(
        zip(*df.select(*columns or df.columns).toArrow().to_pydict().values())
    )
