from tallyloom.runtime import scan_position
from tests.support import rows

SCAN_PARALLELISM_KEY = "spark.sql.leafNodeDefaultParallelism"


def test_scan_position_requires_untransformed_strict_file_scan(spark, tmp_path):
    source_df = spark.range(20).selectExpr("id", "-id AS other")
    json_path = str(tmp_path / "j")
    parquet_path = str(tmp_path / "p")
    source_df.write.json(json_path)
    source_df.write.parquet(parquet_path)
    parquet_df = spark.read.parquet(parquet_path)
    for df in (
        parquet_df,
        spark.read.json(json_path, source_df.schema, mode="FAILFAST"),
    ):
        with scan_position(df) as position:
            with_position_df = df.withColumn("at", position)
            assert rows(with_position_df, "id", "at") == [
                (row_id, row_position)
                for row_id, _, row_position in rows(with_position_df)
            ]
            assert len(set(rows(with_position_df, "at"))) == 20
    for df in (
        source_df,
        parquet_df.repartition(2),
        spark.read.json(json_path, source_df.schema, mode="DROPMALFORMED"),
    ):
        with scan_position(df) as position:
            assert position is None


def test_scan_position_pins_parallelism_temporarily_and_preserves_user_config(spark):
    session = spark.newSession()
    with scan_position(session.range(1)):
        assert session.conf.get(SCAN_PARALLELISM_KEY) == str(
            spark.sparkContext.defaultParallelism
        )
    assert session.conf.get(SCAN_PARALLELISM_KEY, None) is None
    session.conf.set(SCAN_PARALLELISM_KEY, "3")
    with scan_position(session.range(1)):
        assert session.conf.get(SCAN_PARALLELISM_KEY) == "3"
    assert session.conf.get(SCAN_PARALLELISM_KEY) == "3"
