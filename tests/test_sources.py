from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crosswave.design import PARTITION_KEYS
from crosswave.errors import SPARK_ERRORS, MissingColumnError
from crosswave.operators.reshape import pivot_plausible_values
from crosswave.sources import datasets, partitions, releases
from crosswave.sources.tables import assessments_schema, read_table
from tests.support import (
    assert_same_rows,
    get_current_version_dir,
    get_data_file_mtimes,
    collect_row_set,
)

SCHEMA = "x int, cycle int, country string, region string"
EDGE_CASE_NAMES = [
    "Tüvrenya",
    "Ilvar/Doss",
    "Nahm + Selu",
    "a%20b: c=d",
    "",
    " padded ",
    "Côte d'Arvel",
    "back\\slash",
]


@pytest.mark.parametrize(
    "names", [EDGE_CASE_NAMES, ["007", "1.50"]], ids=["punctuation", "digits"]
)
def test_partition_values_round_trip(spark, tmp_path, names):
    df = spark.createDataFrame(
        [(n, 2015, name, name) for n, name in enumerate(names)], SCHEMA
    )
    datasets.write_partitioned(df, str(tmp_path))
    stored_df = datasets.read_dataset(spark, str(tmp_path))
    assert_same_rows(stored_df, df)
    partition_stats = partitions.collect_partition_stats(
        spark, str(tmp_path), df.schema
    )
    assert partition_stats == {(2015, name, name): (1, True) for name in names}
    assert (
        stored_df.filter(partitions.in_partitions(list(partition_stats)[1:])).count()
        == len(names) - 1
    )


def test_replace_partitions_is_idempotent_and_preserves_other_partitions(
    spark, tmp_path
):
    initial_df = spark.createDataFrame(
        [(1, 2000, "A", "North"), (2, 2000, "A", "North"), (3, 2000, "A", "South")],
        SCHEMA,
    )
    datasets.write_partitioned(initial_df, str(tmp_path))
    south_mtimes = get_data_file_mtimes(
        get_current_version_dir(spark, tmp_path) / "cycle=2000/country=A/region=South"
    )
    for _ in range(2):
        datasets.replace_partitions(
            spark.createDataFrame([(9, 2000, "A", "North")], SCHEMA), str(tmp_path)
        )
    assert sorted(
        row.x for row in datasets.read_dataset(spark, str(tmp_path)).collect()
    ) == [3, 9]
    assert (
        south_mtimes and south_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    )
    with pytest.raises(MissingColumnError, match="gender"):
        datasets.scan_partitioned(spark, str(tmp_path), ["x", "gender"])


def test_percent_encoded_partition_paths_from_other_tools_are_decoded(spark, tmp_path):
    for name in EDGE_CASE_NAMES:
        partition_dir = (
            tmp_path
            / f"cycle=2012/country={quote(name, safe='')}/region=St.%20Orm-{quote(name, safe='')}"
        )
        partition_dir.mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                pa.table({"x": [1, 2, 3]}), partition_dir / f"part-{part}.parquet"
            )
    assert collect_row_set(partitions.list_partitions(spark, str(tmp_path))) == {
        (2012, n, f"St. Orm-{n}", 5, 6) for n in EDGE_CASE_NAMES
    }


def test_partition_values_escaped_by_arrow_are_decoded(spark, tmp_path):
    names = [name for name in EDGE_CASE_NAMES if name]
    table = pa.table(
        {
            "x": range(len(names)),
            "cycle": [2012] * len(names),
            "country": names,
            "region": names[::-1],
        }
    )
    pq.write_to_dataset(table, tmp_path, partition_cols=list(PARTITION_KEYS))
    assert collect_row_set(
        datasets.read_dataset(spark, str(tmp_path)), "country", "region"
    ) == set(zip(names, names[::-1]))


def test_missing_or_null_cycle_raises(spark, awkward, tmp_path):
    pq.write_table(pa.table({"x": [1]}), tmp_path / "part-0.parquet")
    with pytest.raises(MissingColumnError, match="cycle, country, region"):
        datasets.read_dataset(spark, str(tmp_path))
    students_df = read_table(spark, awkward, "assessments").withColumn(
        "cycle", F.expr("nullif(cycle, 2018)")
    )
    with pytest.raises(SPARK_ERRORS, match="no cycle"):
        pivot_plausible_values(students_df).count()


def test_compact_export_is_lossless_and_delta_encodes_keys(spark, awkward, tmp_path):
    students_df = read_table(spark, awkward, "assessments")
    for _ in range(2):
        datasets.write_compact(
            students_df, str(tmp_path), delta_columns=["student_uid", "school_uid"]
        )
    assert_same_rows(spark.read.parquet(str(tmp_path)), students_df)
    for path in get_data_file_mtimes(tmp_path):
        for column_chunk in map(pq.read_metadata(path).row_group(0).column, (0, 1)):
            assert (column_chunk.compression, column_chunk.encodings) == (
                "ZSTD",
                ("DELTA_BYTE_ARRAY",),
            )


def test_declared_schema_matches_published_dataset(spark, awkward):
    assert (
        spark.createDataFrame([], assessments_schema()).dtypes
        == read_table(spark, awkward, "assessments").dtypes
    )


def test_release_csv_ingest_enforces_declared_schema(spark, tmp_path):
    header = "row_id,release_year,nth_cycle,cnt,schoolid,studentid,escs_trend,hisei_trend,homepos_trend\n"
    lines = [
        "1,2022,4, XA,007,n/a,0,NA,",
        '2,2022,7,NA,"",1234567,,1e-5,2',
        "3,2022,NA,XA,1,1,1,1,1",
        "4,2022,3,XA,1,1,1,1,1",
    ]
    (tmp_path / "good.csv").write_text(header + "\n".join(lines))
    assert releases.ingest_trend_csv(spark, str(tmp_path)).collect() == [
        (1, 4, " XA", "00007", "00n/a", 0.0, None, None),
        (2, 7, None, None, "1234567", None, 1e-5, 2.0),
    ]
    (tmp_path / "swapped.csv").write_text(
        header.replace("schoolid,studentid", "studentid,schoolid") + lines[0]
    )
    with pytest.raises(SPARK_ERRORS, match="swapped.csv"):
        releases.ingest_trend_csv(spark, str(tmp_path)).collect()


def test_quoted_newline_is_preserved_and_raises_without_multiline(spark, tmp_path):
    header = "row_id,release_year,nth_cycle,cnt,schoolid,studentid,escs_trend,hisei_trend,homepos_trend\n"
    (tmp_path / "release.csv").write_text(header + '1,2022,5,"X\nA",7,8,1,2,3\n')
    assert releases.ingest_trend_csv(spark, str(tmp_path)).collect() == [
        (1, 5, "X\nA", "00007", "00008", 1, 2, 3)
    ]
    with pytest.raises(SPARK_ERRORS, match="release.csv"):
        releases.ingest_trend_csv(spark, str(tmp_path), multiline=False).collect()


def test_empty_dataset_preserves_schema(spark, tmp_path):
    empty_df = spark.createDataFrame([], SCHEMA)
    datasets.write_partitioned(empty_df, str(tmp_path))
    assert_same_rows(datasets.read_dataset(spark, str(tmp_path)), empty_df)
    assert partitions.list_partitions(spark, str(tmp_path)).isEmpty()
