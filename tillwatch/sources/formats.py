"""Readers and writers for each file format, configured for lossless round trips."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from tillwatch.schemas import SOURCE_COLUMN_NAMES

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIMESTAMP_OPTIONS,
    },
}


def build_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Build a writer for ``df`` that fails if the output path already exists."""
    renamed_df = df.toDF(
        *(_get_file_column_name(name, file_format) for name in df.columns)
    )
    return (
        renamed_df.write.format(file_format)
        .options(**_FORMAT_OPTIONS[file_format])
        .mode("errorifexists")
    )


def build_reader(
    spark: SparkSession, schema: StructType | None, file_format: str
) -> DataFrameReader:
    """Build a reader for files written with :func:`build_writer`.

    Use :func:`conform_to_schema` on the loaded data to restore the column names.
    """
    reader = spark.read.format(file_format).options(**_FORMAT_OPTIONS[file_format])
    if schema is None:
        return reader
    fields = [
        StructField(_get_file_column_name(f.name, file_format), f.dataType)
        for f in schema
    ]
    return reader.schema(StructType(fields))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, matched case-insensitively; missing ones are null."""
    quoted_columns = {name.lower(): f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def _get_file_column_name(name: str, file_format: str) -> str:
    """Return the column's name on disk; CSV and JSON use the source system's mixed-case names."""
    return name if file_format == "parquet" else SOURCE_COLUMN_NAMES.get(name, name)
