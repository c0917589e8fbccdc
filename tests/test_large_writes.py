"""Tests for the efficiency of large dataset writes."""

import re

from crosswave import design
from crosswave.design import PARTITION_KEYS
from crosswave.operators.reshape import pivot_plausible_values
from crosswave.sources.datasets import (
    WORKING_COMPRESSION_LEVEL,
    read_dataset,
    write_partitioned,
)
from tests.support import column, get_data_file_mtimes


def make_scored_students(spark, count: int):
    pv_columns = [
        name
        for scale in design.SCALES
        for name in design.plausible_value_columns(scale)
    ]
    return spark.range(count, numPartitions=1).selectExpr(
        *(
            "string(id) AS student_uid",
            "IF(id % 10 = 0, 2003, 2018) AS cycle",
            "'A' AS country",
            "'B' AS region",
        ),
        *(
            f"IF((id + {i}) % 7 = 0, NULL, id + {i} / 100) AS {name}"
            for i, name in enumerate(pv_columns)
        ),
    )


def test_archived_column_is_compressed_in_full_pages(spark, tmp_path):
    key_exprs = ["2018 AS cycle", "'A' AS country", "'B' AS region"]
    write_partitioned(
        spark.range(100_000, numPartitions=1).selectExpr(
            "double(id % 9) AS x", *key_exprs
        ),
        str(tmp_path),
    )
    (data_file,), zstd_magic_bytes = get_data_file_mtimes(tmp_path), bytes.fromhex(
        "28b52ffd"
    )
    assert data_file.read_bytes().count(zstd_magic_bytes) == 1
