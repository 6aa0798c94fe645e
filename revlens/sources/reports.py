"""Report sinks and readers: JSON Lines and headerless CSV folders, and dashboard
extracts saved in split layout.

Writers overwrite one folder per report, named from the scope (the category or
``all``), the report and the dates. Readers take every part of a folder in
parallel and ignore marker and checksum files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# NULL marker in CSV reports, so that an empty text (written as "") stays distinct
# from NULL. Texts that start with a backslash are written with one more, so none
# equals the marker.
CSV_NULL = "\\N"

# Quotes are doubled inside quoted fields, blanks are kept, and quoted fields may
# hold line breaks.
CSV_OPTIONS = {
    "nullValue": CSV_NULL,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
}


def report_folder(root: str, report: str, category: str | None = None, start=None, end=None) -> str:
    """``<root>/<category or all>_<report>[_<start>_<end>]``."""
    parts = [category if category is not None else "all", report]
    if start is not None or end is not None:
        parts += [_day_text(start), _day_text(end)]
    return f"{root.rstrip('/')}/{'_'.join(parts)}"


def _day_text(d) -> str:
    if d is None:
        return "open"
    return d.isoformat() if isinstance(d, dt.date) else str(d)


def write_report_json(df: DataFrame, path: str) -> str:
    """Write a report as a JSON Lines folder, replacing the folder; NULL fields are kept."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def read_report_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Every ``.json`` part of a report folder as typed rows."""
    return spark.read.schema(schema).option("pathGlobFilter", "*.json").json(path)


def write_report_csv(df: DataFrame, path: str, header: bool = False, partition: str | None = None) -> str:
    """Write a report as a CSV folder, replacing it; ``''`` and NULL stay distinct.

    With ``partition``, rows go to one subfolder per value of that column.
    """
    escaped = {
        f.name: F.when(F.startswith(df[f.name], F.lit("\\")), F.concat(F.lit("\\"), df[f.name])).otherwise(df[f.name])
        for f in df.schema
        if isinstance(f.dataType, T.StringType)
    }
    writer = df.withColumns(escaped).write.mode("overwrite").options(**CSV_OPTIONS).option("header", str(header).lower())
    (writer.partitionBy(partition) if partition else writer).csv(path)
    return path


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False) -> DataFrame:
    """Every ``.csv`` part of a report folder, read with the report's schema."""
    rows = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
    texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.startswith(rows[c], F.lit("\\")), F.substr(rows[c], F.lit(2))).otherwise(rows[c]) for c in texts})


# One dashboard extract: column names, row labels and the rows as arrays of values.
SPLIT_LAYOUT = T.StructType(
    [
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("index", T.ArrayType(T.StringType())),
        T.StructField("data", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)


def read_split_extracts(spark: SparkSession, path: str, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Rows of every split-layout extract in a folder, values matched to columns by name.

    ``fields`` maps each output column to (source column name, Spark type); a value
    that does not convert to its type gives NULL. Each file holds one JSON object.
    """
    files = spark.read.schema(SPLIT_LAYOUT).option("multiLine", "true").json(path)
    rows = files.select("columns", F.explode("data").alias("_row"))

    def value(source: str, kind: str):
        pos = F.array_position("columns", F.lit(source))
        return F.when(pos > 0, F.try_element_at("_row", pos.cast("int"))).try_cast(kind)

    return rows.select(*[value(source, kind).alias(name) for name, (source, kind) in fields.items()])
