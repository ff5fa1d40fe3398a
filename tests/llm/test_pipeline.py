"""Tests for the corpus pipeline on hand-crafted cases. The toxic word and password are synthetic."""

import pyarrow as pa
from pyspark.sql.functions import length

import corpus_pipeline
from homeroom.llm.byte_pairs import BytePairCodec
from tests.llm.corpora import documents, random_text, write_corpus

CLEAN_DOCS = [(n, random_text(n, 60)) for n in range(100)]
TOXIC_DOCS = [
    (n, f"{random_text(n, 58)} grumpledork grumpledork") for n in range(100, 140)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[1][1]),
    (201, CLEAN_DOCS[2][1] + " more"),
    CLEAN_DOCS[3],
]
CONTAMINATED_DOC = (300, f"{random_text(300, 40)} {random_text('item', 30)}")
SECRET_DOC = (400, f"{random_text(400, 60)} password=hunter22")
EDGE_CASE_DOCS = [
    (500, None),
    (501, ""),
    (None, random_text(502, 60)),
    (503, random_text(503, 200_000)),
]
ALL_DOCS = [
    *CLEAN_DOCS,
    *TOXIC_DOCS,
    *DUPLICATE_DOCS,
    CONTAMINATED_DOC,
    SECRET_DOC,
    *EDGE_CASE_DOCS,
]


def write_test_corpus(data_dir):
    labels = [(n, 1, int(n >= 100)) for n in range(135)]
    return write_corpus(
        data_dir,
        documents=ALL_DOCS,
        labels=labels,
        benchmark=[(1, random_text("item", 30))],
    )


def ids(rows):
    return sorted((row[0] for row in rows), key=str)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_test_corpus(tmp_path)
    docs = input_df = documents(spark, ALL_DOCS).withColumn(
        "n_chars", length("text").cast("long")
    )
    remaining_rows = list(ALL_DOCS)
    for (name, stage), dropped_rows in zip(
        corpus_pipeline.STAGES, [TOXIC_DOCS, DUPLICATE_DOCS, [CONTAMINATED_DOC], []]
    ):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        for row in dropped_rows:
            remaining_rows.remove(row)
        assert docs.dtypes == input_df.dtypes and ids(docs.collect()) == ids(
            remaining_rows
        ), name

    redacted = SECRET_DOC[1].replace("hunter22", "[REDACTED]")
    assert docs.filter("doc_id = 400").select("text", "n_chars").first() == (
        redacted,
        len(redacted),
    )
    token_rows = corpus_pipeline.tokenize(spark, docs, data_dir).collect()
    decoded = BytePairCodec.from_file().decode_ids(
        pa.array([row.token_ids for row in token_rows])
    )
    expected = dict(remaining_rows) | {400: redacted, 500: ""}
    assert {
        row.doc_id: data.decode() for row, data in zip(token_rows, decoded.tolist())
    } == expected
    assert all(row.decodes_exactly for row in token_rows)


def test_run_tokenizes_documents_that_pass_all_stages(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_test_corpus(tmp_path))
    assert ids(tokens_df.select("doc_id").collect()) == ids(
        [*CLEAN_DOCS, SECRET_DOC, *EDGE_CASE_DOCS]
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
