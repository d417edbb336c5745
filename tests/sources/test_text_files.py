import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tallyloom.sources import delimited, files, lines
from tests.samples import NAN
from tests.support import collect_column, rows

EDGE_CASE_TEXTS = [
    "a,b",
    "a\tb",
    '"',
    'say "hi"',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    " padded ",
    "#1",
    "null",
    "😀",
]


@pytest.mark.parametrize("separator", [",", "\t"])
def test_special_characters_round_trip(spark, table, tmp_path, separator):
    schema = "t string, n bigint, x double"
    folder = str(tmp_path / "out")
    records = [(text, i, 0.1 * i) for i, text in enumerate(EDGE_CASE_TEXTS)]
    delimited.write_delimited(
        table(schema, *records, ("", -1, NAN)), folder, separator=separator
    )
    result_df = delimited.read_delimited(
        spark, folder, schema, separator=separator, line_breaks_in_fields=True
    )
    assert rows(result_df) == [*sorted(records), (None, -1, None)]


def test_each_file_has_one_bom_and_header_and_rerun_overwrites_output(table, tmp_path):
    for count in (9, 5):
        df = table(
            "`이름` string, n int",
            *[(text, i) for i, text in enumerate(EDGE_CASE_TEXTS[:count])],
        ).coalesce(1)
        delimited.write_delimited(
            df, str(tmp_path / "out"), byte_order_mark=True, rows_per_file=2
        )
    file_contents = [
        path.read_bytes().decode() for path in (tmp_path / "out").glob("*.csv")
    ]
    assert len(file_contents) == 3 and all(
        text.startswith("\ufeff이름,n\n") for text in file_contents
    )
    records = [
        record
        for text in file_contents
        for record in list(csv.reader(io.StringIO(text, newline="")))[1:]
    ]
    assert sorted(text for text, _ in records) == sorted(EDGE_CASE_TEXTS[:5])


def test_inferred_schema_uses_bigint_and_puts_key_column_first(spark, tmp_path):
    (tmp_path / "scores.csv").write_bytes("\ufeff키,번호\r\n197,1번\r\n".encode())
    df = delimited.read_delimited(spark, str(tmp_path / "scores.csv"), key="번호")
    assert df.dtypes == [("번호", "string"), ("키", "bigint")] and rows(df) == [
        ("1번", 197)
    ]


def test_line_numbers_stay_in_order_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    content = ["" if i % 10 == 9 else f"줄 {i}\rx" for i in range(1_500)] + ["last"]
    (tmp_path / "big.csv").write_bytes(("\ufeff" + "\r\n".join(content)).encode())
    (tmp_path / "small.csv").write_bytes(b"\nsecond\n")
    (tmp_path / "ignored.bak").write_text("x")
    assert spark.read.text(str(tmp_path / "big.csv")).rdd.getNumPartitions() > 10
    lines_df = lines.read_lines(spark, str(tmp_path), "*.csv")
    expected = [
        ("", 0, ""),
        ("", 1, "second"),
        *[(content[0], line_no, line) for line_no, line in enumerate(content)],
    ]
    assert rows(lines_df, "first_line", "line_no", "line") == expected


def test_highly_compressible_lines_stay_distributed_across_partitions(spark, tmp_path):
    for file_no in range(40):
        (tmp_path / f"{file_no}.csv").write_text("same\n" * 500)
    partition_sizes = collect_column(
        lines.read_lines(spark, str(tmp_path)).groupBy(spark_partition_id()).count(),
        "count",
    )
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) <= 10_000


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text(',\t|" \\a한', max_size=5), min_size=1, max_size=5),
        min_size=20,
        max_size=60,
    ),
    st.sampled_from(",\t|"),
)
def test_split_fields_round_trips_csv_writer_output(table, records, separator):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(records)
    df = table("line string", *zip(buffer.getvalue().splitlines()))
    assert (
        collect_column(
            df.select(lines.split_fields("line", separator).alias("fields")), "fields"
        )
        == records
    )


def test_split_fields_preserves_unbalanced_quotes_and_long_fields(table):
    df = table(
        "line string", ("5'11\",x",), ('"open,x',), ('"' + 'a""' * 50_000 + '",x',)
    )
    fields = collect_column(
        df.select(lines.split_fields("line", ",").alias("fields")), "fields"
    )
    assert fields == [["5'11\"", "x"], ['"open', "x"], ['a"' * 50_000, "x"]]


def test_skipping_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("h1,h2\nskipped\n\nn1,\nshort\n\n1,2,3\n4,5\n")
    lines_df = lines.read_lines(spark, str(tmp_path))
    assert rows(lines.filter_data_lines(lines_df, skip=[1, 3, 5]), "line_no") == [
        (4,),
        (6,),
        (7,),
    ]
    assert rows(lines.skip_lines(lines_df, 2), "line_no", "first_line") == [
        (4, "n1,"),
        (6, "n1,"),
        (7, "n1,"),
    ]
    preview_df = lines.read_first_records(spark, str(tmp_path), "*", 2, skip=2)
    assert rows(lines.cells(preview_df).drop("file_path", "line_no")) == [
        (0, 0, "n1", "short"),
        (0, 1, None, None),
        (1, 0, "n1", "1"),
        (1, 1, None, "2"),
    ]


@pytest.mark.parametrize("records", [None, 9])
def test_partial_read_returns_typed_dataframe(spark, tmp_path, records):
    (tmp_path / "a.csv").write_bytes(
        "\ufeffnote\r\n\r\nid;n;x\r\nskipped\r\na; +7 ;0.5;more\r\nb;7.0\r\n".encode()
    )
    (tmp_path / "b.csv").write_text("note\nn;x\n8;word")
    (tmp_path / "c.csv").write_text("note\nx\n1")
    options = {
        "separator": ";",
        "skip": [0, 3],
        "records": records,
        "optional_columns": 1,
    }
    result_df = delimited.read_delimited_part(
        spark, str(tmp_path), "id string, n bigint, x double", **options
    )
    assert rows(result_df.drop("file_path")) == [
        (2, None, 8, None),
        (4, "a", 7, 0.5),
        (5, "b", None, None),
    ]


def test_hidden_files_are_read_exactly_once(spark, tmp_path):
    names = [".dot.csv", "_a=b.csv", "_old/plain.txt", "_under.txt", "plain.csv"]
    for name in [*names, "_other.bak"]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"header\r\n{name}\n")
    lines_df = lines.filter_data_lines(
        lines.read_lines(spark, str(tmp_path), "*.{csv,txt}")
    )
    assert rows(lines_df, "line", "line_no", "first_line") == [
        (name, 1, "header") for name in names
    ]


def test_preview_does_not_read_entire_file(spark, tmp_path):
    with open(tmp_path / "huge.csv", "wb") as file:
        file.write(b"h\n1\n2\n")
        # Extend as a sparse file: the last line uses no disk space but exceeds Spark's maximum string size.
        file.truncate(3 << 30)
    assert rows(lines.read_first_records(spark, str(tmp_path), "*", 2), "line") == [
        ("1",),
        ("2",),
    ]


def test_uploads_with_unsafe_names_stay_inside_landing_folder(spark, table, tmp_path):
    names = [
        "../../up.csv",
        "_hidden.csv",
        "same.csv",
        "same.csv",
        "한 글*[x]:%20.csv",
        "𠮷" * 300 + ".csv",
        ".csv",
    ]
    uploads_df = table(
        "file_id bigint, file_name string, body string",
        *[(i - 1, name, name) for i, name in enumerate(names)],
    )
    folder = tmp_path / "a folder" / "landed"
    files.land_uploads(uploads_df, "body", str(folder))
    assert {path.parent for path in tmp_path.rglob("*.csv")} == {folder}
    landed_df = files.with_file_id(lines.read_lines(spark, str(folder), "*.csv"))
    assert rows(landed_df, "file_id", "line") == list(enumerate(names, -1))
