"""Reports that apply each operator to a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as ``<table>.parquet``. Text and
token id outputs are reported as SHA-256 digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from homeroom.llm import chat, warc
from homeroom.llm.batches import configure_arrow_batch_size
from homeroom.llm.byte_pairs import BytePairCodec
from homeroom.llm.decontamination import flag_contaminated
from homeroom.llm.fitting import is_held_out
from homeroom.llm.near_duplicates import near_duplicate_groups
from homeroom.llm.quality import fit_quality
from homeroom.llm.secret_scans import SECRET_PATTERNS, secret_spans
from homeroom.llm.sketches import SimilarityConfig
from homeroom.llm.substrings import remove_repeated_passages
from homeroom.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity
from homeroom.sources.storage import new_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and configure the session to send small Arrow batches to Python."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of regex matches.

    An ``assign`` span covers the name as well as the value. ``n_confirmed`` counts the additional
    spans that were validated by decoding and parsing.
    """
    documents = read_table(spark, data_dir, "documents")
    all_spans = col("found")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(all_spans, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return documents.select(
        "doc_id", secret_spans("text", with_names=True).alias("found")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
        (size(all_spans) - size(filter_by_kind(*SECRET_PATTERNS)))
        .cast("long")
        .alias("n_confirmed"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to a quarter of its words changed."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


def token_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip = BytePairCodec.from_file(ranks_path).round_trip("text")
    tokenized = read_table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("both")
    )
    token_ids = col("both.token_ids")
    return tokenized.select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity classifier on the corpus, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    score = fit_corpus_toxicity_model(spark, data_dir).score("text")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int"))
    )


def quality_grades(
    spark: SparkSession, data_dir: str, least_grade: int = 1
) -> DataFrame:
    """Return each document's expected grade on the ``labels.quality`` scale.

    The scale may have any number of grades. ``tail_probability`` is P(grade >= ``least_grade``),
    and ``selected`` is true when that is at least 0.5. Held-out labels are excluded from training.
    """
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    ratings = labels.select("doc_id", col("quality").alias("grade"))
    assessment = fit_quality(documents, ratings).assess("text", least_grade)
    return (
        documents.select(
            "doc_id", is_held_out().alias("held_out"), assessment.alias("assessment")
        )
        .select("doc_id", "held_out", "assessment.*")
        .withColumn("selected", col("tail_probability") >= 0.5)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 13-word passages seen in an earlier document.

    ``kept_sha256`` is the digest of the remaining words, joined by single spaces.
    """
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(single_spaced, 256).alias("kept_sha256"),
        size("intervals").alias("n_intervals"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and an 85% Jaccard threshold."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=3, percent=85)
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the new directory ``output`` and list the records read back."""
    path = output or new_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.select_archived_pages(warc.scan_archives(spark, path)).drop("payload")


def chat_digests(events: DataFrame) -> DataFrame:
    """Render conversations from an event log, parse them back and return counts and digests.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the text selected by the loss mask.
    """
    formatted = col("formatted")
    parsed = chat.render_conversations(chat.replay_events(events)).select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        array_join(chat.masked_texts(formatted, col("loss_spans")), "").alias(
            "trained"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
