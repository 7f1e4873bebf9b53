"""Read and write CSV files with a header, using a dialect that round-trips strings exactly."""

import uuid

from pyspark.sql import DataFrame, SparkSession

_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV files at ``path``. Nulls are written as empty fields, empty strings as two quotes."""
    df.write.mode("overwrite").csv(path, **_DIALECT)


def read_csv(
    spark: SparkSession, path: str, schema: str, *, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema, distinguishing empty strings from nulls.

    By default each line is one record, so an unclosed quote corrupts only that line and files are splittable.
    ``multi_line`` lets quoted fields span lines. Use it for ``write_csv`` output, where quotes are always closed.
    """
    # Spark reads any field equal to nullValue as null, which by default includes quoted empty strings.
    null_sentinel = uuid.uuid4().hex
    return spark.read.csv(
        path, schema=schema, nullValue=null_sentinel, multiLine=multi_line, **_DIALECT
    )
