"""Test schema validation, shared storage, versioned tables, and CSV round trips."""

import csv
import json
import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, floor, lit, raise_error, xxhash64

from homeroom.plans.features import training_features
from homeroom.plans.intake import parse_distinct_dates, load_sources, validate_sources
from homeroom.sources.csv_files import read_csv, write_csv
from homeroom.sources.layered import MAX_LAYERS, KeyedTable
from homeroom.sources.loads import compute_load_boundaries, pending_loads
from homeroom.sources.schemas import SOURCES, SchemaError
from homeroom.sources.storage import Folder, replace_table, shared_root
from homeroom.sources.versioned import VersionedTable
from homeroom.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.sample_tables import profile_row


def test_schema_error_lists_missing_and_mistyped_columns_before_writing(
    spark, tables, tmp_path
):
    data_dir = tables()
    invalid_df = spark.createDataFrame(
        [(1, 5)], "sa_scholar_id bigint, transit_time int"
    )
    invalid_df.write.mode("overwrite").parquet(f"{data_dir}/commute.parquet")
    message = (
        "commute.*transit_time should be string but is int.*walking_time .* is missing"
    )
    with pytest.raises(SchemaError, match=message):
        load_sources(spark, data_dir, staging=str(tmp_path))
    with pytest.raises(SchemaError, match=message):
        training_features(spark, data_dir, output=str(tmp_path / "features"))
    with pytest.raises(SchemaError, match=message):
        Warehouse(spark, commute=invalid_df)
    assert not list(tmp_path.iterdir())


def test_warehouse_accepts_dataframes_with_extra_columns(spark):
    contacts = spark.createDataFrame(
        [("x", "1 Elm St", 1)], ["note", "address", "sa_scholar_id"]
    )
    warehouse = Warehouse(spark, contacts=contacts)
    assert warehouse["contacts"].collect() == [(1, "1 Elm St")]
    with pytest.raises(KeyError, match="commute"):
        warehouse["commute"]


def test_staging_is_idempotent(spark, messy_dir, tmp_path):
    for _ in range(2):
        load_sources(spark, messy_dir, staging=str(tmp_path))
    for name in SOURCES:
        staged_df = spark.read.parquet(str(tmp_path / name))
        assert_same_rows(
            staged_df.toArrow(), Warehouse(spark, messy_dir)[name].toArrow()
        )


def test_quarantine_stores_invalid_rows_with_failed_rule(spark, tables, tmp_path):
    commute = [(1, "5", "")] + [(2, "far", "")] * 3
    data_dir = tables(scholar_profile=[profile_row(1)], commute=commute)
    validate_sources(spark, data_dir, quarantine=str(tmp_path))
    actual = spark.read.parquet(str(tmp_path)).collect()
    record = {"sa_scholar_id": 2, "transit_time": "far", "walking_time": ""}
    assert all(
        row.table_name == "commute" and json.loads(row.record) == record
        for row in actual
    )
    counts = {row.rule_name: row.failed_rows for row in actual}
    assert counts == {
        "no_profile": 3,
        "bad_number": 3,
        "repeated_row": 2,
        "repeated_id": 2,
    }


def test_parse_distinct_dates_counts_unparseable_values(spark):
    df = spark.createDataFrame(
        [("8-7-2023",), ("8-7-2023",), ("15-8-2022",), (None,)], ["text"]
    )
    assert set(parse_distinct_dates(df, "text").collect()) == {
        ("8-7-2023", date(2023, 8, 7), 2),
        ("15-8-2022", None, 1),
        (None, None, 1),
    }


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, conf):
        dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: dirs[-1],
            setCheckpointDir=dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_root(make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    assert Path(shared_root(make_fake_session("local[2]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_root(make_fake_session(master, {}))


def test_replace_table_does_not_overwrite_unrelated_files(spark, tables):
    data_dir = tables()
    for path in (data_dir, f"{data_dir}/term_calendar.parquet"):
        with pytest.raises(FileExistsError, match="not an earlier output"):
            replace_table(spark.range(1), path)
    assert len(Warehouse(spark, data_dir).terms) == 26


def test_failed_rerun_preserves_output_and_cleans_up_temp_files(
    spark, tmp_path, monkeypatch
):
    table_path = str(tmp_path / "table")
    csv_path = str(tmp_path / "export")
    replace_table(spark.range(3), table_path)
    write_csv(spark.range(3), csv_path, "id")
    scratch_dir = Folder(spark, str(tmp_path / "scratch"))
    monkeypatch.setattr(
        "homeroom.sources.storage.shared_root", lambda spark: scratch_dir.path
    )
    failing_df = spark.range(9).filter(assert_true(col("id") < 8, "lost").isNull())
    for rerun in (
        lambda: replace_table(failing_df, table_path),
        lambda: write_csv(failing_df, csv_path, "id"),
    ):
        with pytest.raises(PySparkException, match="lost"):
            rerun()
    assert (
        spark.read.parquet(table_path).count()
        == read_csv(spark, csv_path, "id bigint").count()
        == 3
    )
    assert not scratch_dir.names()
    assert (
        replace_table(
            spark.read.parquet(table_path).filter("id > 0"), table_path
        ).count()
        == 2
    )


def test_marker_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "markers"))
    assert folder.names() == []
    folder.add_text("done", "é")
    with pytest.raises(FileExistsError):
        folder.add_text("done", "again")
    assert (folder.names(), folder.read_text("done")) == (["done"], "é")


def test_loads_cover_each_row_once_with_skewed_timestamps(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, minute) for minute in [0] * 90 + list(range(9))
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "loaded_at timestamp_ntz")
    loads = pending_loads(compute_load_boundaries(df, 3), [])
    assert [df.filter(load.holds()).count() for load in loads] == [93, 3, 3]
    resumed_loads = pending_loads(compute_load_boundaries(df, 2), [loads[0].label])
    assert [df.filter(load.holds()).count() for load in resumed_loads] == [2, 4]
    assert (
        pending_loads(compute_load_boundaries(df, 5), [load.label for load in loads])
        == []
    )


class TestVersionedTable:
    SCHEMA = "key int, value string"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(spark, str(tmp_path), self.SCHEMA, floor(col("key") / 10))

    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: spark.createDataFrame(list(pairs), self.SCHEMA)

    def test_merge_rewrites_only_affected_partitions(self, spark, table, rows):
        def upsert(existing_df, updates_df):
            return existing_df.join(updates_df, "key", "left_anti").union(updates_df)

        assert table.read().isEmpty()
        table.merge("one", rows((1, "a"), (2, "b"), (11, "c")), upsert)
        unaffected_files = table.read(near=rows((12, ""))).inputFiles()
        table.merge("two", rows((2, "B"), (3, "D")), upsert)
        assert sorted(table.read().collect()) == [
            (1, "a"),
            (2, "B"),
            (3, "D"),
            (11, "c"),
        ]
        assert unaffected_files and set(unaffected_files) < set(
            table.read().inputFiles()
        )
        assert sorted(spark.read.parquet(*table.superseded()).collect()) == [
            (1, "a"),
            (2, "b"),
        ]

    def test_append_is_idempotent_per_label(self, table, rows):
        for label in ("one", "two-b", "one"):
            table.append(label, rows((1, label)))
        assert table.labels() == ["one", "two-b"]
        assert sorted(table.read().collect()) == [(1, "one"), (1, "two-b")]

    def test_failed_write_preserves_previous_version(self, table, rows):
        table.replace("one", rows((1, "a")))
        failing_df = rows((2, "b")).withColumn(
            "value", raise_error("disk full").cast("string")
        )
        with pytest.raises(PySparkException, match="disk full"):
            table.replace("two", failing_df)
        assert table.read().collect() == [(1, "a")]
        table.replace("two", rows((2, "b")))
        assert table.read().collect() == [(2, "b")]


def test_small_upserts_are_compacted_without_rewriting_base_layer(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value string", ["id"])
    table.upsert(
        "history", spark.range(50_000).withColumn("value", F.hex(xxhash64("id")))
    )
    base_files = set(table.read().inputFiles())
    for i in range(2 * MAX_LAYERS):
        updates_df = spark.range(i % 3, 3, numPartitions=1).withColumn(
            "value", lit(str(i))
        )
        table.upsert(f"change-{i}", updates_df)
    files = set(table.read().inputFiles())
    assert (
        base_files < files and len({Path(file).parent for file in files}) <= MAX_LAYERS
    )
    assert table.read().count() == 50_000
    assert sorted(table.read().filter("id < 3").collect()) == [
        (0, "15"),
        (1, "15"),
        (2, "15"),
    ]


def test_csv_export_preserves_special_characters_and_sorts_globally(
    spark, configured, tmp_path
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    # Generate random strings dominated by characters that CSV writers and parsers treat specially.
    alphabet = [*'"",\\\r\n \t#aé\U0001f3e0\0', "\r\n"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)]
    texts += ["null", "NaN", "x" * 100_000, "", None]
    rows = [
        (2**63 - 1 - i, text, rng.random() ** 20, rng.choice([True, False, None]))
        for i, text in enumerate(texts)
    ]
    schema = "id bigint, text string, chance double, flag boolean"
    path = str(tmp_path / "export")
    write_csv(spark.createDataFrame([(0, "stale", 0.0, True)], schema), path, "id")
    write_csv(spark.createDataFrame(rows, schema), path, "id")

    expected = sorted((key, text or None, prob, flag) for key, text, prob, flag in rows)
    assert sorted(map(tuple, read_csv(spark, path, schema).collect())) == expected
    files = sorted(Path(path).glob("*.csv"))
    actual = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as handle:
            actual += [
                (int(row["id"]), row["text"] or None) for row in csv.DictReader(handle)
            ]
    assert len(files) > 1 and actual == [row[:2] for row in expected]
