"""CSV and JSON record files."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.dates import epoch_millis

# Options that make CSV round trips exact: no trimming, RFC 4180 quoting,
# NULL as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": '""',
}


#: Stands for a quoted empty field while reading; else it would turn into NULL.
_EMPTY = "\x00"


def read_staged_csv(reader: DataFrameReader, path: str) -> DataFrame:
    """Read CSV files written with ``CSV_OPTIONS``: quotes, line breaks within a value,
    empty strings and NULLs come back as they were."""
    df = reader.options(**CSV_OPTIONS | {"emptyValue": _EMPTY, "multiLine": True}).csv(path)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    restored = [F.when(df[_quoted(c)] != _EMPTY, df[_quoted(c)]).when(df[_quoted(c)] == _EMPTY, "").alias(c) for c in text]
    return df.select(*[restored[text.index(c)] if c in text else df[_quoted(c)] for c in df.columns])


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def read_csv(spark: SparkSession, path: str, null_value: str = "NA") -> DataFrame:
    """A CSV file with a header, every value read as a string (no inference
    pass); ``NA`` and empty fields are NULL. Cast the columns you need."""
    return spark.read.csv(
        path,
        header=True,
        inferSchema=False,
        nullValue=null_value,
        enforceSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        escape='"',
        multiLine=True,
    )


def json_records(df: DataFrame, decimals: int = 10) -> DataFrame:
    """Records as the JSON datasets publish them: dates as epoch milliseconds
    at UTC midnight, doubles rounded to ``decimals`` places; column order kept."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DateType):
            cols.append(epoch_millis(f.name).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.round(F.col(f.name), decimals).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def json_writer_options() -> dict:
    """Writer options that keep NULL fields as explicit ``null``."""
    return {"ignoreNullFields": False}


def json_record_schema(df: DataFrame) -> T.StructType:
    """The schema of ``json_records(df)``, for reading written records back."""
    fields = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DateType):
            fields.append(T.StructField(f.name, T.LongType()))
        elif isinstance(f.dataType, T.FloatType):
            fields.append(T.StructField(f.name, T.DoubleType()))
        else:
            fields.append(T.StructField(f.name, f.dataType))
    return T.StructType(fields)
