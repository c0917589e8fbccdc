"""Helpers for building small test corpora. All texts, names, addresses and numbers in this package are synthetic."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th the ing er an ou st wh ea ly".split(),
    "de": "sch ung ein ch ge ü ä keit zu pf".split(),
    "fr": "é eau oi que ç è ment ai eux ê".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "x",
    "1 2 3",
    "ÀB  Cd\u00a0É\x00e\x1cf ",
    "😀 漢字\u2581 İı\u212a",
    "a" * 3000,
]
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate seeded random text from the syllables of a language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(ASCII_LOWER))


def make_documents(texts: list, ids: list | None = None, **columns: list) -> pa.Table:
    """Build a documents table with optional extra string columns. IDs start at 0 unless `ids` is given."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return pa.table({"doc_id": doc_ids, **string_columns})


def make_embeddings(vectors, ids: list | None = None) -> pa.Table:
    """Build a table of float32 embedding vectors."""
    vec_ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    values = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return pa.table(
        {"vec_id": vec_ids, "embedding": pa.array(values, pa.list_(pa.float32()))}
    )


def to_spark_df(
    spark: SparkSession, table: pa.Table, num_partitions: int = 2
) -> DataFrame:
    """Convert an Arrow table to a DataFrame with at most `num_partitions` partitions."""
    return spark.createDataFrame(table).coalesce(num_partitions)


def write_source_tables(path, **tables: pa.Table) -> str:
    """Write the tables to a source directory as Parquet and return its path."""
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def count_python_stages(df: DataFrame) -> int:
    """Count the `ArrowEvalPython` (Python UDF) nodes in the physical plan."""
    return df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")


def collect_sorted(df: DataFrame, *order: str) -> list[dict]:
    """Collect all rows as dicts, sorted by the given columns with nulls last."""
    return df.toArrow().sort_by([(name, "ascending") for name in order]).to_pylist()
