"""CSV sink and source with a declared schema.

Options are chosen so that a write followed by a read gives back the same rows:
quotes are doubled (RFC 4180), leading and trailing spaces are kept, embedded
newlines are read with multiLine, timestamps keep microseconds, and null is an
unquoted empty field while an empty string is a quoted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

#: Stands for a quoted empty field while reading, which Spark would otherwise take for a null.
EMPTY = "\x00empty\x00"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TS_FORMAT,
    "timestampNTZFormat": TS_FORMAT,
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV folder with a header line; values are written exactly as stored."""
    (df.write.mode(mode).options(**_COMMON).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false").option("escapeQuotes", "true")
     .csv(path))


def read_csv(spark, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV folder with a header under a declared schema (never inferred)."""
    rows = (spark.read.options(**_COMMON).option("emptyValue", EMPTY).option("multiLine", "true").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("enforceSchema", "true")
            .schema(schema).csv(path))
    texts = {f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)}
    return rows.select(*[F.when(F.col(f"`{c}`") == EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) if c in texts
                         else F.col(f"`{c}`") for c in rows.columns])


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a CSV folder at `path` and read it back with df's schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
