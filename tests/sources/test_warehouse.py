from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from tallyloom import runtime
from tallyloom.sources.folders import HadoopFileSystem
from tallyloom.sources.merged import MergedTable
from tallyloom.sources.tables import range_source, table_from_values
from tallyloom.sources.warehouse import Warehouse, append_tag
from tests.support import rows, count_scanned_rows


def make_failing_df(spark):
    return spark.range(1).select(
        raise_error(lit("made-up failure")).cast("int").alias("k")
    )


def test_tables_from_values(spark):
    from_columns_df = table_from_values(
        spark, {"a": [1], "b": ["x"], "unused": [0]}, "b string, a int"
    )
    from_records_df = table_from_values(spark, [{"a": 1, "b": "x"}], "b string, a int")
    assert rows(from_columns_df) == rows(from_records_df) == [("x", 1)]
    assert rows(range_source(spark, 3, 6)) == [(3,), (4,), (5,)]


def test_replace_can_read_from_target_table(warehouse, table):
    original_df = warehouse.replace("t", table("k int", (1,)))
    warehouse.replace("t", original_df.select((col("k") + 1).alias("other")))
    reloaded_df = Warehouse(warehouse.spark, warehouse.location).read("t")
    assert reloaded_df.columns == ["other"] and rows(reloaded_df) == [(2,)]
    assert rows(original_df) == [(1,)]


def test_failed_replace_all_leaves_tables_unchanged(warehouse, table, spark):
    warehouse.replace_all({"a": table("k int", (1,)), "b": table("k int", (1,))})
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace_all({"a": table("k int", (2,)), "b": make_failing_df(spark)})
    assert rows(warehouse.read("a")) == rows(warehouse.read("b")) == [(1,)]
    assert rows(warehouse.replace("b", table("k int", (3,)))) == [(3,)]


@pytest.mark.parametrize(
    ("last_file", "expected"),
    [("/_commits/", 1), ("/a/v00000002/_READY", 2), ("/b/v00000002/_READY", 2)],
)
def test_replace_all_commits_atomically(
    warehouse, table, monkeypatch, last_file, expected
):
    warehouse.replace_all(dict.fromkeys("ab", table("k int", (1,))))
    write_text = HadoopFileSystem.write_text

    def failing_write_text(self, path, text):
        if last_file in path:
            raise InterruptedError
        write_text(self, path, text)

    monkeypatch.setattr(HadoopFileSystem, "write_text", failing_write_text)
    with pytest.raises(InterruptedError):
        warehouse.replace_all(dict.fromkeys("ab", table("k int", (2,))))
    assert rows(warehouse.read("a")) == rows(warehouse.read("b")) == [(expected,)]


def test_replace_routed_writes_rows_to_target_tables(warehouse, table):
    df = table("k int, v string", (1, "a"), (2, "b"))
    stored_tables = warehouse.replace_routed(
        df, col("v"), {"a": ["k"], "b": ["v", "k"], "unused": ["v"]}
    )
    assert {name: rows(table_df) for name, table_df in stored_tables.items()} == {
        "a": [(1,)],
        "b": [("b", 2)],
        "unused": [],
    }


def test_append_resolves_columns_by_name_and_is_idempotent(warehouse, table):
    warehouse.replace("t", table("k bigint, v string", (1, "a")))
    for _ in range(2):
        warehouse.append("t", table("v string, k int", ("b", 2)), "monday")
    assert rows(warehouse.read("t").withColumn("tag", append_tag())) == [
        (1, "a", ""),
        (2, "b", "monday"),
    ]
    with pytest.raises(ValueError, match="columns"):
        warehouse.append("t", table("k int", (3,)), "tuesday")
    with pytest.raises(ValueError, match="tag"):
        warehouse.append("t", table("k int, v string"), "../elsewhere")


def test_failed_append_can_be_retried(warehouse, table, spark):
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.append("t", make_failing_df(spark), "monday")
    assert warehouse.read("t").isEmpty()
    warehouse.append("t", table("k int", (1,)), "monday")
    assert rows(warehouse.read("t")) == [(1,)]


def test_sql_binds_named_parameters(warehouse, table):
    warehouse.replace("notes", table("v string", ("it's",), ("other",)))
    assert rows(
        warehouse.sql("SELECT * FROM notes WHERE v = :v", ["notes"], {"v": "it's"})
    ) == [("it's",)]
    with pytest.raises(KeyError, match="no table"):
        warehouse.read("absent")


def test_merge_aggregates_correctly_across_compactions_and_retries(warehouse, table):
    totals_table = MergedTable(
        warehouse,
        "t",
        "k",
        lambda df: df.groupBy("k").agg(F.sum("n").alias("n")),
        compact_after=2,
    )
    for batch_no in range(5):
        for _ in range(2):
            totals_table.merge(
                table("k int, n bigint", (-1, 1), (batch_no, 10)), f"batch-{batch_no}"
            )
        assert rows(totals_table.read()) == [
            (-1, batch_no + 1),
            *[(key, 10) for key in range(batch_no + 1)],
        ]
    assert warehouse.count_appends("t") <= 2 < len(warehouse.versions("t"))
    assert rows(totals_table.read_keys(table("k int", (-1,), (99,)))) == [(-1, 5)]


def test_batch_replay_after_compaction_is_idempotent(warehouse, table):
    totals_table = MergedTable(
        warehouse, "t", "k", lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
    )
    for _ in range(3):
        totals_table.merge(table("k int, n bigint", (1, 10)), "batch-0")
        totals_table.compact()
    assert rows(totals_table.read()) == [(1, 10)]


def test_key_lookup_scan_stays_bounded_as_table_grows(
    warehouse, spark, table, configure
):
    configure("spark.sql.adaptive.enabled", False)
    keys_df = table("id bigint", (7,), (8,), (150_000,), (-(2**63),), (None,))
    scanned_row_counts = []
    for size in (200_000, 2_000_000):
        history_table = MergedTable(
            warehouse, f"t{size}", "id", lambda df: df.distinct(), sorted_by=("id",)
        )
        history_table.merge(spark.range(size))
        history_table.compact()
        assert rows(history_table.read_keys(keys_df)) == [(7,), (8,), (150_000,)]
        scanned_row_counts.append(
            count_scanned_rows(
                history_table.read_keys(keys_df.filter("id > 0")), history_table.name
            )
        )
    assert max(scanned_row_counts) <= 45_000


def test_small_merges_do_not_rewrite_large_table(warehouse, spark, table):
    warehouse.replace("t", spark.range(0, 40, numPartitions=40))
    ids_table = MergedTable(
        warehouse, "t", "id", lambda df: df.distinct(), compact_after=1
    )
    for new_id in (1, 99):
        ids_table.merge(table("id bigint", (new_id,)))
    assert ids_table.read().count() == 41 and len(warehouse.versions("t")) == 1


def test_publishing_preserves_previous_output_and_removes_staging_folder(
    spark, tmp_path
):
    fs = HadoopFileSystem(spark, str(tmp_path))
    target = tmp_path / "out"
    target.mkdir()
    (target / "precious.txt").write_text("keep me")
    with pytest.raises(InterruptedError), fs.publishing(str(target)) as staging_folder:
        fs.write_text(f"{staging_folder}/partial.txt", "")
        raise InterruptedError
    assert [path.name for path in tmp_path.rglob("*.txt")] == ["precious.txt"] and (
        target / "precious.txt"
    ).exists()

    with fs.publishing(str(target)) as staging_folder:
        fs.write_text(f"{staging_folder}/new.txt", "")
    assert [path.name for path in target.glob("*.txt")] == ["new.txt"]
    assert [path.read_text() for path in tmp_path.glob("_replaced/*/precious.txt")] == [
        "keep me"
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_replaced", "out"]


def test_staged_files_use_checkpoint_dir_and_are_cleaned_up(spark, table):
    with runtime.staged(table("k int", (1,))) as staged_df:
        files = [Path(path.removeprefix("file://")) for path in staged_df.inputFiles()]
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
            for path in files
        )
    assert files and not any(path.exists() for path in files)


def test_derived_session_inherits_sql_config_without_modifying_parent(spark):
    parent = spark.newSession()
    parent.conf.set("spark.sql.pivotMaxValues", "7")
    parent._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "1g"
    )
    derived = runtime.with_settings(
        parent.range(1), {"spark.sql.shuffle.partitions": "3"}
    ).sparkSession
    assert derived.conf.get("spark.sql.pivotMaxValues") == "7"
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (parent, derived)
    ] == ["8", "3"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
