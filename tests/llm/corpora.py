"""Helpers for building small test corpora. All words, pages and labels are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "count",
    "score",
    "label",
    "rank",
    "size",
    "row",
    "kept",
    "text_hash",
    "digest",
    "key",
)

SYLLABLES = (
    "ba be bi do du fa fe gé ha ki la lo mü na ne pi ra ri sa to vu we ya zo".split()
)


def words(seed, count):
    """Generate ``count`` synthetic words deterministically from ``seed``."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(seed, count):
    return " ".join(words(seed, count))


def arrow_table(table_name, rows):
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table_name, rows, partitions=3):
    """Create a DataFrame from ``rows``, with extra columns to expose column name collisions."""
    table = arrow_table(table_name, rows)
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(
            column, pa.array(["extra"] * len(table), pa.string())
        )
    return spark.createDataFrame(table).repartition(partitions)


def documents(spark, rows, partitions=3):
    return make_df(spark, "documents", list(rows), partitions)


def write_corpus(data_dir, **rows_by_table):
    """Write the corpus tables to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, rows_by_table.get(table_name, [])),
            Path(data_dir, f"{table_name}.parquet"),
        )
    return str(data_dir)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def query_documents(sql, data_dir):
    """Run ``sql`` in DuckDB against the documents table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(data_dir, "documents.parquet"))
        )
        return connection.sql(sql).to_arrow_table()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InArrow", "InPandas"))
