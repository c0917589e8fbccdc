from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest

from crosswave.errors import SPARK_ERRORS
from crosswave.runtime import (
    materialize,
    pin_as_table,
    make_rolling_materializer,
    create_scratch_dir,
    scratch_scope,
)
from tests.support import collect_row_set


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_rolling_materializer_keeps_only_latest_successful_write(spark):
    materialize_next = make_rolling_materializer("steps")
    first_df = materialize_next(spark.range(3))
    first_file = get_first_input_file(first_df)
    with pytest.raises(SPARK_ERRORS):
        materialize_next(first_df.selectExpr("1 DIV id AS id"))
    assert first_file.exists()
    second_df = materialize_next(first_df.selectExpr("2 * id AS id"))
    assert not first_file.exists() and collect_row_set(second_df) == {(0,), (2,), (4,)}


def test_scratch_scope_deletes_only_its_own_tables(spark):
    earlier_df = pin_as_table(spark.range(2), "earlier")
    materialize_next = make_rolling_materializer("steps")
    with scratch_scope(), ThreadPoolExecutor(1) as pool:
        outer_df = pin_as_table(earlier_df, "outer")
        with scratch_scope():
            inner_df = pin_as_table(outer_df, "inner")
            retained_dfs = [
                materialize(inner_df),
                materialize_next(inner_df),
                pool.submit(pin_as_table, inner_df, "apart").result(),
            ]
            output_dir = Path(urlparse(create_scratch_dir(spark, "output")).path)
        assert (
            get_first_input_file(outer_df).exists()
            and not get_first_input_file(inner_df).exists()
        )
    assert output_dir.exists() and not get_first_input_file(outer_df).exists()
    assert all(
        collect_row_set(df) == {(0,), (1,)} for df in [earlier_df, *retained_dfs]
    )
