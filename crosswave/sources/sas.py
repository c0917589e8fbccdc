"""A distributed reader for directories of SAS files that decodes records with pandas inside Spark tasks."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from crosswave.functions.sql import quote_identifier
from crosswave.runtime import materialize, estimate_task_count, task_rows

FILE_PATTERN = "*.{xpt,XPT,sas7bdat,SAS7BDAT}"

# pandas decodes zero in the transport (XPORT) format as 16^-65, the smallest number that format can represent.
TRANSPORT_ZERO = 16.0**-65

# Transport files are written in 80-byte blocks ("cards"), and the last one is padded with spaces.
CARD_BYTES = 80


def read_sas(
    spark: SparkSession, folder: str, schema: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read the columns in `schema` from every SAS file in a directory, adding a `file_name` column.

    Transport files have fixed-length records, so large ones are split across tasks. SAS7BDAT files are not
    splittable, so each is streamed by a single task. Blank strings and missing numbers are read as null.
    """
    declared_schema = DataType.fromDDL(schema)
    column_names = declared_schema.names
    records_per_task = task_rows(spark)

    def plan_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                starts = (
                    range(0, _count_records(path), records_per_task)
                    if _is_transport(path)
                    else [0]
                )
                yield pd.DataFrame({"path": path, "start": starts})

    def read_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                for chunk in _read_records(
                    path, int(start), records_per_task, encoding
                ):
                    yield _select_columns(chunk, column_names).assign(
                        file_name=path.rpartition("/")[2]
                    )

    paths_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", FILE_PATTERN)
        .load(folder)
        .select("path")
    )
    splits_df = materialize(
        paths_df.mapInPandas(plan_splits, "path string, start bigint")
    )
    storage_schema = StructType(
        [StructField(field.name, _get_storage_type(field)) for field in declared_schema]
    )
    records_df = splits_df.repartition(
        estimate_task_count(spark, splits_df.count() * records_per_task)
    ).mapInPandas(read_splits, storage_schema.add("file_name", StringType()))
    return records_df.select(*map(_cast_to_declared_type, declared_schema), "file_name")


def _select_columns(pdf: pd.DataFrame, column_names: list[str]) -> pd.DataFrame:
    """Select columns case-insensitively, allowing for the transport format truncating names to eight characters."""
    columns_by_name = {name.lower(): column for name, column in pdf.items()}
    return pd.DataFrame(
        {
            name: columns_by_name[
                name.lower() if name.lower() in columns_by_name else name.lower()[:8]
            ]
            for name in column_names
        }
    )


def _get_storage_type(field: StructField) -> DataType:
    """Return the type a field is stored as. SAS supports only strings and doubles."""
    return field.dataType if isinstance(field.dataType, StringType) else DoubleType()


def _cast_to_declared_type(field: StructField) -> Column:
    value = F.col(quote_identifier(field.name))
    if isinstance(field.dataType, StringType):
        return F.nullif(F.rtrim(value), F.lit("")).alias(field.name)
    return (
        F.when(F.abs(value) == TRANSPORT_ZERO, 0.0)
        .otherwise(value)
        .cast(field.dataType)
        .alias(field.name)
    )


def _is_transport(path: str) -> bool:
    return path.lower().endswith(".xpt")


@contextmanager
def _open_reader(path: str, encoding: str | None = None) -> Iterator[tuple]:
    """Open a Hadoop-style path and yield the file handle with a pandas reader that has parsed the header."""
    if path.startswith("file:"):
        filesystem = fs.LocalFileSystem()
        fs_path = path.removeprefix("file:")
    else:
        filesystem, fs_path = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    file_format = "xport" if _is_transport(path) else "sas7bdat"
    with filesystem.open_input_file(fs_path) as file:
        yield file, pd.read_sas(
            file, format=file_format, encoding=encoding, iterator=True
        )


def _count_records(path: str) -> int:
    """Count the records in a transport file. pandas' own count mistakes blank fields near the end for padding."""
    with _open_reader(path) as (file, reader):
        data_bytes = file.size() - reader.record_start
        last_card = (
            file.read_at(CARD_BYTES, file.size() - CARD_BYTES) if data_bytes else b""
        )
        padding_bytes = min(
            len(last_card) - len(last_card.rstrip(b" ")), CARD_BYTES - 1
        )
        return -(-(data_bytes - padding_bytes) // reader.record_length)


def _read_records(
    path: str, start: int, count: int, encoding: str
) -> Iterator[pd.DataFrame]:
    with _open_reader(path, encoding) as (file, reader):
        if _is_transport(path):
            reader.nobs = _count_records(path) - start
            offset = file.seek(reader.record_start + start * reader.record_length)
            chunk = reader.read(count)
            yield chunk.assign(
                **_extract_raw_text_fields(
                    file.read_at(file.tell() - offset, offset), reader.fields, encoding
                )
            )
        else:
            while not (chunk := reader.read(count)).empty:
                yield chunk


def _extract_raw_text_fields(
    raw_bytes: bytes, fields: list[dict], encoding: str
) -> dict[str, np.ndarray]:
    """Decode text fields without trimming. SAS pads only with spaces, but pandas also strips tabs and newlines."""
    record_dtype = [
        (field["name"].decode(), f"S{field['field_length']}") for field in fields
    ]
    records = np.frombuffer(raw_bytes, record_dtype)
    text_field_names = (
        name
        for (name, _), field in zip(record_dtype, fields)
        if field["ntype"] == "char"
    )
    return {name: np.char.decode(records[name], encoding) for name in text_field_names}
