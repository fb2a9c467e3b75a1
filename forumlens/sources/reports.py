"""CSV export of reports and their exact read-back.

Reports are written as a CSV folder with one header row per part file and NULL as an
empty field.  Padded, quoted, empty and multi-line texts come back unchanged.  Spark writes doubles with Java's shortest round-trip form (``7.0E-4``),
so a value read back with the declared schema is the same double.  Reading back
always uses the report's declared schema: inference would turn the hour bucket
``00`` into the number 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV = {
    "header": "true",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Stands for an empty text while reading; U+FFFF is no character, so no text holds it.
_EMPTY = "\uffff"


def write_report_csv(report: DataFrame, path: str) -> str:
    """Write ``report`` (already sorted) as a CSV folder at ``path``, replacing it."""
    report.write.mode("overwrite").options(**_CSV, emptyValue='""').csv(path)
    return path


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report folder back with its declared schema, never an inferred one."""
    read = (
        spark.read.schema(schema)
        .options(**_CSV, emptyValue=_EMPTY, multiLine="true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    restored = lambda c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c)
    return read.select(*(restored(c) if c in texts else F.col(c) for c in read.columns))
