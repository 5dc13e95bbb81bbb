from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from quitanda.concurrency import run_concurrently
from quitanda.sources import scratch
from quitanda.sources.files import TemporaryFolder
from quitanda.sources.partitioned import PartitionedTable
from quitanda.sources.store import Store
from quitanda.streaming.sinks import upsert
from tests.support.tables import rows

SCHEMA = "id INT, month STRING"


def get_table_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_csv_and_json_round_trips_preserve_values(spark, store):
    texts = [
        None,
        "",
        " padded ",
        "a,b",
        'say "so"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#7",
        "São 😀",
        "\t",
    ]
    df = spark.createDataFrame(
        [(text, number) for number, text in enumerate(texts)], "text STRING, number INT"
    )
    assert rows(store.save_csv("commas", df)) == rows(df)
    assert rows(store.save_csv("tabs", df, sep="\t", header=False)) == rows(df)
    assert rows(store.save_json("documents", df, compression="gzip")) == rows(df)


def test_save_fully_overwrites_only_target_table_in_dynamic_overwrite_mode(
    spark, store, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    store.save("neighbour", spark.range(3))
    assert not store.has("table")
    store.save_partitioned(
        "table", spark.createDataFrame([(1, "01"), (2, "02")], SCHEMA), "month"
    )
    assert rows(
        store.save_partitioned(
            "table", spark.createDataFrame([(3, "02")], SCHEMA), "month"
        )
    ) == [(3, "02")]
    assert store.has("table")
    assert store.load("neighbour").count() == 3


def test_store_rejects_folder_with_unmanaged_files(spark, out):
    (out / "raw").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="no job wrote"):
        Store(spark, out)
    Store(spark, out / "raw").save("table", spark.range(3))
    assert Store(spark, out / "raw").has("table")


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialise(spark.range(3))
    with scratch.releasing_scratch():
        inner_dfs = [
            scratch.materialise(outer_df),
            *run_concurrently(spark, lambda: scratch.materialise(outer_df)),
        ]
        folders = [get_table_folder(df) for df in inner_dfs]
        assert all(
            folder.parent == Path(urlparse(scratch.get_shared_folder(spark)).path)
            for folder in folders
        )
    with scratch.materialised(outer_df) as temp_df:
        folders.append(get_table_folder(temp_df))
    assert not any(folder.exists() for folder in folders)
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path))


def test_replace_clears_partitions_with_no_remaining_rows(spark, store):
    initial_df = spark.createDataFrame([(1, "01"), (2, None), (3, "03")], SCHEMA)
    table = PartitionedTable(store, "table", initial_df.schema, "month")
    table.create(initial_df)
    table.replace(
        ["01", "02", None], table.read(["01", None]).selectExpr("id", "'02' AS month")
    )
    assert rows(table.read()) == [(1, "02"), (2, "02"), (3, "03")]
    with pytest.raises(ValueError, match="letters, digits and hyphens"):
        table.replace(["01/../.."], initial_df.limit(0))


def test_interrupted_partition_swap_is_completed_on_reopen(
    spark, store, out, monkeypatch
):
    initial_df = spark.createDataFrame([(1, "01"), (2, "01"), (3, "02")], SCHEMA)
    table = PartitionedTable(store, "table", initial_df.schema, "month")
    table.create(initial_df)

    def delete_partition_files_and_fail(_partitions):
        for file in (out / "table" / "month=01").iterdir():
            file.unlink()
        raise InterruptedError

    monkeypatch.setattr(table, "_publish", delete_partition_files_and_fail)
    with pytest.raises(InterruptedError):
        upsert(table, spark.createDataFrame([(2, "01"), (4, "01")], SCHEMA), ["id"])
    reopened = PartitionedTable(store, "table", initial_df.schema, "month")
    assert rows(reopened.read()) == [(1, "01"), (2, "01"), (3, "02"), (4, "01")]


def test_hex_ids_compress_below_65_percent_of_raw_size(spark, store):
    ids_df = spark.range(20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS id", "'2018-01' AS month"
    )
    table = PartitionedTable(store, "by_month", ids_df.schema, "month")
    table.create(ids_df.limit(1))
    saved = [
        scratch.materialise(ids_df),
        store.save("plain", ids_df),
        store.save_partitioned("parts", ids_df, "month"),
    ]
    for stored_df in (*saved, table.replace(["2018-01"], ids_df)):
        assert (
            sum(
                Path(urlparse(file).path).stat().st_size
                for file in stored_df.inputFiles()
            )
            < 0.65 * 32 * 20_000
        )
