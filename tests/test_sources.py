import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import StructType

from tallyweave.plans.batches import create_small_dataframe
from tallyweave.plans.workspace import generate_unique_name
from tallyweave.sources import delimited, lines, numeric, tables
from tallyweave.sources.batched import AppendTable, SnapshotTable
from tallyweave.sources.notes import JsonStore
from tests.compare import assert_same_rows


def test_line_order_is_preserved_across_splits_and_compressed_files(
    spark, tmp_path, configure
):
    (tmp_path / "a.txt").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 60_001))
    )
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"1\r\n2\r\n3"))
    configure("spark.sql.files.maxPartitionBytes", 70_000)
    configure("spark.sql.files.openCostInBytes", 70_000)
    lines_df = lines.read_lines(spark, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 4
    assert_same_rows(
        lines.add_line_numbers(lines_df).selectExpr(
            "count(*)", "count_if(line_no = line)"
        ),
        [(60_003, 60_003)],
    )
    assert_same_rows(
        lines.head_lines(lines_df, 1).drop("file_name"), [(1, "1"), (1, "1")]
    )
    assert_same_rows(
        lines.tail_lines(lines_df, 1).drop("file_name"), [(3, "3"), (60_000, "60000")]
    )


def test_read_lines_rejects_splits_below_minimum_size(spark, tmp_path, configure):
    (tmp_path / "a.txt").write_text("line\n" * 100)
    configure("spark.sql.files.maxPartitionBytes", 200)
    with pytest.raises(PySparkException, match="at least 64 KiB"):
        lines.read_lines(spark, str(tmp_path)).collect()


def test_skip_headers_drops_only_first_line_of_each_file(spark, tmp_path, any_size):
    for name, content in {"a": "head\nx\nhead\n", "b": "\ny\n", "c": "head\n"}.items():
        (tmp_path / name).write_text(content)
    assert_same_rows(
        lines.skip_headers(lines.read_lines(spark, str(tmp_path))).select("line"),
        [("x",), ("head",), ("y",)],
    )


def test_parse_matrix_numbers_rows_in_file_name_order(spark, tmp_path):
    (tmp_path / "part-1").write_text("5,6\n7\n")
    (tmp_path / "part-0").write_text("1,2\n\n3, 4e0\n")
    lines_df = lines.read_lines(spark, str(tmp_path))
    assert numeric.infer_width(lines_df) == 2
    expected = [
        (0, [1.0, 2.0], None),
        (1, None, ""),
        (2, [3.0, 4.0], None),
        (3, [5.0, 6.0], None),
        (4, None, "7"),
    ]
    assert_same_rows(numeric.parse_matrix(lines_df, 2), expected)


def test_csv_table_quoting_and_schema_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,plays\n"x, ""y""",3\n\\N,4\n')
    schema = StructType.fromDDL("name string, plays bigint")
    quoted_df = delimited.create_csv_table(
        spark, generate_unique_name("quoted"), schema, str(tmp_path)
    )
    assert_same_rows(quoted_df, [('x, "y"', 3), (None, 4)])
    unquoted_df = delimited.create_csv_table(
        spark, generate_unique_name("plain"), schema, str(tmp_path), quote=""
    )
    assert_same_rows(unquoted_df, [('"x', None), (None, 4)])
    assert delimited.read_csv(spark, str(tmp_path)).dtypes == [
        ("name", "string"),
        ("plays", "int"),
    ]


@pytest.mark.parametrize(
    "write", [tables.write_text, tables.write_csv, tables.write_table]
)
def test_writers_keep_full_precision_and_never_overwrite(spark, tmp_path, write):
    rows = [(1, 0.1 + 0.2), (2**62, 5e-324), (3, None)]
    df = create_small_dataframe(spark, rows, "n bigint, value double")
    assert_same_rows(write(df, f"{tmp_path}/out"), rows, tolerance=0)
    with pytest.raises(PySparkException, match="already exists"):
        write(df, f"{tmp_path}/out")


def test_overwrite_table_rejects_schema_mismatch(spark):
    table_name = generate_unique_name("numbers")
    tables.overwrite_table(spark.range(2), table_name)
    with pytest.raises(ValueError, match="has the columns"):
        tables.overwrite_table(spark.range(5).toDF("other"), table_name)
    assert spark.table(table_name).count() == 2


def test_overwrite_table_rejects_location_with_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        tables.overwrite_table(
            spark.range(2), generate_unique_name("numbers"), str(tmp_path)
        )
    assert (tmp_path / "precious.txt").exists()


def test_failed_batch_preserves_snapshot_and_can_be_retried(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(2), "first")
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(9).where(assert_true(col("id") < 8, "lost").isNull()), "a/b.c"
        )
    reopened_table = SnapshotTable(spark, str(tmp_path))
    assert reopened_table.read().count() == 2
    reopened_table.replace(spark.range(9), "a/b.c")
    reopened_table.replace(spark.range(5), "first")
    assert (list(reopened_table.labels()), reopened_table.read().count()) == (
        ["first", "a/b.c"],
        9,
    )


def test_retention_only_removes_old_snapshots_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1), "earlier run")
    table = SnapshotTable(spark, str(tmp_path), keep=1)
    for label in "abc":
        table.replace(spark.range(1), label)
    assert [
        int(snapshot_dir.name[:10]) for snapshot_dir in sorted(tmp_path.glob("0*"))
    ] == [0, 3]


def test_append_is_idempotent_per_batch_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for label, num_rows in [("a", 1), ("b", 2), ("a", 4)]:
        table.append(spark.range(num_rows), label)
    assert (table.read().count(), table.read_last().count()) == (3, 2)


def test_json_store_never_overwrites_existing_entry(spark, tmp_path):
    store = JsonStore(spark, f"{tmp_path}/notes")
    store.write("first", {"value": 0.1 + 0.2})
    with pytest.raises(FileExistsError):
        store.write("first", {})
    assert (store.names(), store.read("first")) == (["first"], {"value": 0.1 + 0.2})
