"""Tests for table, trend store, taxonomy and warehouse I/O."""

import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.panels import EDGE_CASE_NAMES
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_input_df,
    collect_rows,
)
from trendlift.jobs import ingest
from trendlift.plans import ingestion, preparation
from trendlift.plans.panel import Panel
from trendlift.sources import files, schemas, scratch, trend_store, warehouse
from trendlift.sources.tables import (
    MissingTableError,
    read_input,
    read_table,
    write_table,
)
from trendlift.sources.taxonomy import Taxonomy
from trendlift.sources.versioned import VersionedTable


def trends(spark, names):
    return spark.createDataFrame(
        list(enumerate(names)), "authorid long, trend_name string"
    )


def test_accepts_warehouse_column_names_string_keys_and_json_taxonomy(
    spark, golden_dir, tmp_path
):
    for name in schemas.WAREHOUSE_TABLES:
        df = read_table(spark, golden_dir, name).drop("country", "loaded_at")
        string_keys = {
            key: F.col(key).cast("string") for key in df.columns if key.endswith("id")
        }
        df = df.withColumns(string_keys).withColumnRenamed("label_type", "type")
        write_table(df.toDF(*map(str.upper, df.columns)), str(tmp_path), name)
    (tmp_path / "label_taxonomy.json").write_text(
        '{\n"object_detection_sport":\n["skis"]}'
    )
    expected = preparation.prepare_panel(spark, golden_dir).drop("country")
    assert_same_rows(
        preparation.prepare_panel(spark, str(tmp_path)),
        expected.withColumn("authorid", F.col("authorid").cast("string")),
    )


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(MissingTableError, match="mart_authors"):
        read_input(spark, str(tmp_path), schemas.AUTHORS)
    write_table(spark.range(1).toDF("authorid"), str(tmp_path), schemas.AUTHORS)
    with pytest.raises(
        schemas.MissingColumnError, match="mart_authors lacks.* nb_followers"
    ):
        ingestion.validate_raw_tables(spark, str(tmp_path))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = scratch.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert paths and all(checkpoint_dir.removeprefix("file:") in path for path in paths)


def test_short_lived_tables_drops_only_tables_created_in_scope(spark):
    outer_files = scratch.materialize(spark.range(3)).inputFiles()
    with scratch.short_lived_tables(spark):
        scoped_files = scratch.materialize(spark.range(3)).inputFiles()
    assert files.exists(spark, outer_files[0]) and not files.exists(
        spark, scoped_files[0]
    )


def test_drop_materialized_deletes_only_scratch_tables(spark, tmp_path):
    permanent_df = write_table(spark.range(3), str(tmp_path), "own")
    scratch_df = scratch.materialize(spark.range(3))
    paths = [df.inputFiles()[0] for df in (permanent_df, scratch_df)]
    scratch.drop_materialized(permanent_df, scratch_df, scratch_df)
    assert [files.exists(spark, path) for path in paths] == [True, False]


def test_stored_result_cleans_up_intermediate_tables(spark):
    intermediate_files = []

    @scratch.stored_result
    def double_ids(df, times):
        intermediate = (
            double_ids(df, times - 1) if times > 1 else scratch.materialize(df)
        )
        intermediate_files.extend(intermediate.inputFiles())
        return intermediate.selectExpr("2 * id AS id")

    assert_same_rows(double_ids(spark.range(3), 2), [(0,), (4,), (8,)])
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(cluster_session, "anything")


def test_trend_names_round_trip_and_reads_prune_partitions(spark, tmp_path):
    names = [*EDGE_CASE_NAMES, "42", "x" * 400, "__HIVE_DEFAULT_PARTITION__", "..", ""]
    stored = trend_store.write_trends(trends(spark, names), str(tmp_path), "pattern")
    assert_same_rows(stored.drop("label_type"), enumerate(names))
    trend_dir = trend_store.trend_folder(str(tmp_path), "pattern")
    for author_id, name in enumerate(names):
        trend_df = trend_store.read_trends(spark, trend_dir, name)
        assert collect_rows(trend_df, "authorid") == [(author_id,)]
    assert "PartitionFilters: [isnotnull(part" in get_executed_plan(trend_df)


def test_write_trends_overwrites_only_given_label_type(spark, configure, tmp_path):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    store = str(tmp_path)
    trend_store.write_trends(trends(spark, ["a", "b"]), store, "pattern")
    shoe_files = trend_store.write_trends(
        trends(spark, ["s"]), store, "shoe"
    ).inputFiles()
    trend_store.write_trends(trends(spark, ["b"]), store, "pattern")
    assert_same_rows(
        trend_store.read_all_trends(spark, store),
        [("pattern", "b", 0), ("shoe", "s", 0)],
    )
    trend_store.write_trends(trends(spark, []), store, "pattern")
    assert_same_rows(trend_store.read_all_trends(spark, store), [("shoe", "s", 0)])
    assert trend_store.read_trends(spark, f"{store}/shoe").inputFiles() == shoe_files


@pytest.mark.parametrize("label_type", ["", ".", ".."])
def test_trend_folder_rejects_unsafe_path_components(label_type):
    with pytest.raises(ValueError, match="cannot name"):
        trend_store.trend_folder("store", label_type)


def test_file_per_trend_layout_uses_file_name_as_trend_name(spark, tmp_path):
    names = ["23W_fur", "a+b 100%", "042"]
    for author_id, name in enumerate(names):
        table = pa.table({"AUTHORID": [author_id], "trend_name": ["bare"]})
        pq.write_table(table, tmp_path / f"{name}.parquet")
    actual = trend_store.read_trends(spark, str(tmp_path)).select(
        "authorid", "trend_name"
    )
    assert_same_rows(actual, enumerate(names))


def test_taxonomy_above_inline_limit_matches_inlined_taxonomy(spark, awkward_dir):
    panel = Panel(spark, awkward_dir)

    def classify_labels(taxonomy):
        predicates = (
            taxonomy.is_wearable(),
            taxonomy.suggests_sport(),
            taxonomy.is_luxury(),
        )
        return panel.labels.select(
            "label_name", *predicates, taxonomy.lists("no such group")
        )

    large_taxonomy = Taxonomy(panel.taxonomy.groups, inline_entries=1)
    assert_same_rows(classify_labels(large_taxonomy), classify_labels(panel.taxonomy))
    expected = panel.segmented(panel.authors)
    panel.taxonomy = large_taxonomy
    assert_same_rows(panel.segmented(panel.authors), expected)


def test_label_catalog_is_written_as_single_json_object(spark, golden_dir, tmp_path):
    catalog_path = tmp_path / "labels.json"
    ingestion.build_label_catalog(spark, golden_dir, str(catalog_path))
    assert json.loads(catalog_path.read_text(encoding="utf-8")) == {
        "object_detection": ["dog", "dress", "skis"],
        "pattern": ["fur", "linen", "zebra"],
        "shoe_brand": ["stride", "velo"],
    }


def test_snapshot_is_idempotent_and_matches_source(spark, awkward_dir, tmp_path):
    for _ in range(2):
        ingest.snapshot_tables(
            spark, warehouse.FolderWarehouse(awkward_dir), str(tmp_path / "raw")
        )
    for name in schemas.WAREHOUSE_TABLES:
        snapshot = read_table(spark, str(tmp_path / "raw"), name)
        assert snapshot.schema == read_table(spark, awkward_dir, name).schema
        assert_same_rows(snapshot, read_table(spark, awkward_dir, name))


def test_snapshot_validates_source_and_target_before_writing(
    spark, golden_dir, tmp_path
):
    source = warehouse.FolderWarehouse(golden_dir)
    with pytest.raises(warehouse.WarehouseError, match="absent"):
        ingest.snapshot_tables(spark, source, str(tmp_path), ["MART_AUTHORS", "absent"])
    with pytest.raises(ValueError, match="warehouse itself"):
        ingest.snapshot_tables(spark, source, golden_dir + "/")
    assert not list(tmp_path.iterdir())


def test_warehouse_settings_are_read_from_environment():
    # The URL and credentials are dummy test values.
    environ = {
        warehouse.URL_ENV_VAR: "jdbc:example://nowhere",
        warehouse.USER_ENV_VAR: "someone",
        warehouse.PASSWORD_ENV_VAR: "not-a-password",
        warehouse.OPTIONS_ENV_VAR: '{"schema": "marts"}',
    }
    source = warehouse.open_warehouse(environ=environ)
    assert source.options == {
        "schema": "marts",
        "user": "someone",
        "password": "not-a-password",
    }
    assert "not-a-password" not in repr(source)
    with pytest.raises(warehouse.WarehouseError, match=warehouse.URL_ENV_VAR):
        warehouse.open_warehouse(environ={})


def test_folder_warehouse_runs_select_and_rejects_ddl(spark, golden_dir):
    source = warehouse.FolderWarehouse(golden_dir)
    assert collect_rows(
        source.query(spark, "SELECT count(*), '{x}' FROM MART_AUTHORS;")
    ) == [(6, "{x}")]
    with pytest.raises(warehouse.WarehouseError):
        source.query(spark, "DROP TABLE mart_authors")


def test_partitioned_jdbc_read_returns_all_rows(spark, tmp_path):
    # Spark's bundled Derby runs as an embedded in-memory database and opens no port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:marts;create=true"
    rows = [
        (None, 1.0, "US"),
        (5, None, "US"),
        *((key * 100, 2.0, "FR") for key in range(-3, 30)),
    ]
    authors = create_input_df(spark, schemas.AUTHORS, rows).toDF(
        "AUTHORID", "NB_FOLLOWERS", "COUNTRY"
    )
    authors.coalesce(1).write.jdbc(url, "MART_AUTHORS")
    source = warehouse.JdbcWarehouse(url, {"numPartitions": "4"})

    assert source.table(spark, "MART_AUTHORS").rdd.getNumPartitions() == 4
    ingest.snapshot_tables(spark, source, str(tmp_path), ["MART_AUTHORS"])
    assert_same_rows(read_input(spark, str(tmp_path), schemas.AUTHORS), rows)
    statement = "SELECT authorid FROM mart_authors WHERE authorid < 0"
    extracted = ingest.extract_query(
        spark, source, statement, str(tmp_path), "negative", split_by="authorid"
    )
    assert_same_rows(extracted, [(-300,), (-200,), (-100,)])
    with pytest.raises(warehouse.WarehouseError, match="absent"):
        source.table(spark, "absent")


def test_versioned_table_upserts_by_key_and_compacts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], max_changes=2)
    batches = [
        [(1, "a"), (1, "b"), (None, "n")],
        [(2, "c")],
        [(2, "d"), (2, "e")],
        [(1, "f")],
        [],
    ]
    expected_states, state = [], []
    for rows in batches:
        table.merge(spark.createDataFrame(rows, "key long, value string"))
        state = [row for row in state if row[0] not in {key for key, _ in rows}] + rows
        expected_states.append(state)
    for version, expected in enumerate(expected_states):
        assert_same_rows(table.read(version), expected)
    assert [int(Path(path).name.split("-")[0]) for path in table.superseded()] == [
        0,
        1,
        2,
    ]


def test_appends_are_compacted_and_key_lookup_prunes_buckets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), bucket_by="id")
    for batch_id in range(40):
        table.merge(spark.range(10 * batch_id, 10 * batch_id + 10, numPartitions=1))
    assert_same_rows(table.read(), spark.range(400))
    assert len(list(tmp_path.iterdir())) - len(table.superseded()) == 7
    bucket_df = table.read(33, near=spark.range(7, 8).selectExpr("int(id) AS id"))
    assert (7,) in collect_rows(bucket_df) and bucket_df.count() < 30
    assert "PartitionFilters: [isnotnull(key_bucket" in get_executed_plan(bucket_df)


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.merge(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            spark.range(9).filter(
                F.when(F.col("id") == 8, F.raise_error("stopped")).isNull()
            )
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    assert table.merge(spark.range(3), version=1)
    assert not table.merge(spark.range(99), version=1)
    assert table.read().count() == 3
