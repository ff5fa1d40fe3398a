"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory containing the labels and the benchmark. All stages but the last
preserve the input columns. Null text is treated as empty, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from homeroom.llm.byte_pairs import BytePairCodec
from homeroom.llm.decontamination import drop_contaminated
from homeroom.llm.near_duplicates import drop_near_duplicates
from homeroom.llm.queries import read_table, fit_corpus_toxicity_model
from homeroom.llm.secret_scans import redact_secrets
from homeroom.llm.toxicity import drop_toxic
from homeroom.session import start_session
from homeroom.sources.storage import ScratchFolder, new_folder, write_new_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels."""
    return drop_toxic(docs, fit_corpus_toxicity_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked at 80 percent similarity of their 5-word shingles. Duplicates that share
    an id are reduced to one row. Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near-exact match of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars`` if present. No rows are dropped."""
    redacted = redact_secrets("text")
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", redacted)
    n_chars = when(redacted != col("text"), length(redacted)).otherwise(col("n_chars"))
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a round-trip check for each document."""
    round_trip = BytePairCodec.from_file().round_trip("text")
    original_bytes = coalesce("text", lit("")).cast("binary")
    return docs.select("doc_id", "text", round_trip.alias("both")).select(
        "doc_id",
        "both.token_ids",
        size("both.token_ids").cast("long").alias("n_tokens"),
        (col("both.decoded") == original_bytes).alias("decodes_exactly"),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_copy),
    ("decontamination", decontaminate),
    ("secret_scans", redact),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and write the result as a new table.

    Each stage's output is checkpointed as Parquet on shared storage, so losing an executor only
    reruns tasks of the current stage. Intermediate tables are deleted when the run ends.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchFolder(spark, "corpus-stages") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return write_new_table(
            final_stage(spark, docs, sf_dir),
            output or new_folder(spark, "corpus-tokens"),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the table of token ids")
    arguments = parser.parse_args()
    print(
        f"{run(start_session(), arguments.corpus, arguments.output).count()} documents encoded"
    )
