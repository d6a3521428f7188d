"""JSON-lines: parse delivered lines against the fixed raw schema, read and write files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from gridlake.schemas import RAW_COLUMNS, RAW_SCHEMA

CORRUPT_COLUMN = "_corrupt_line"

# Parser settings shared by line parsing and file reads: strict numbers, ISO
# times with offset-less values read as UTC, and the malformed text captured.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "timeZone": "UTC",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowSingleQuotes": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

_PARSE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def _has_type(path: str, data_type: T.DataType) -> Column:
    """Whether the value at ``path`` of ``_variant`` is missing, null or of the field's own JSON type."""
    kind = F.coalesce(F.schema_of_variant(F.try_variant_get("_variant", path, "variant")), F.lit("VOID"))
    if isinstance(data_type, T.DoubleType):
        return kind.rlike(r"^(VOID|BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")
    if isinstance(data_type, T.TimestampType):
        text = F.try_variant_get("_variant", path, "string")
        return (kind == "VOID") | ((kind == "STRING") & text.rlike(DATE_TIME))
    return kind.isin("VOID", "STRING")


def parse_json_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line into a ``record`` struct of the ten raw fields and mark it valid.

    A line is valid when it is one JSON object whose present, non-null known
    fields have their types (strings, numbers, ISO date-times; a missing
    offset means UTC). Unknown fields are ignored and missing ones are NULL.
    An invalid line gets a ``record`` with all ten fields NULL. Parsing runs
    in the JVM, line by line inside each task; no line leaves its task.
    """
    parsed = F.from_json(F.col(line_col), _PARSE_SCHEMA, JSON_OPTIONS)
    # In brackets, a second value or text behind the object shows up as more or broken JSON.
    variant = F.try_parse_json(F.concat(F.lit("["), F.col(line_col), F.lit("]")))
    out = lines.withColumns({"_parsed": parsed, "_variant": variant})
    valid = (F.col("_parsed").isNotNull() & F.col(f"_parsed.{CORRUPT_COLUMN}").isNull()
             & (F.size(F.try_variant_get("_variant", "$", "array<variant>")) == 1)
             & F.schema_of_variant(F.try_variant_get("_variant", "$[0]", "variant")).startswith("OBJECT"))
    for field in RAW_SCHEMA.fields:
        valid &= _has_type(f"$[0].{field.name}", field.dataType)
    out = out.withColumn("is_valid", F.coalesce(valid, F.lit(False)))
    record = F.struct(*[F.when(F.col("is_valid"), F.col(f"_parsed.{c}")).alias(c)
                        for c in RAW_COLUMNS])
    return out.withColumn("record", record).drop("_parsed", "_variant")


def read_jsonl(spark: SparkSession, path: str, fail_fast: bool = True) -> DataFrame:
    """Read JSON-lines files with the fixed raw schema; unknown fields are ignored.

    With ``fail_fast`` a malformed record stops the job instead of being
    loaded as NULLs.
    """
    options = dict(JSON_OPTIONS)
    options.pop("columnNameOfCorruptRecord")
    if fail_fast:
        options["mode"] = "FAILFAST"
    return spark.read.options(**options).schema(RAW_SCHEMA).json(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one UTF-8 JSON object per line with every field, NULL as ``null``,
    and times in ISO-8601 UTC with microseconds. Parent folders are created.

    Files are compressed, as the repeated field names take most of a line. One task reads
    a compressed file, so none holds more than a million lines.
    """
    (df.write.mode(mode)
       .option("compression", "gzip")
       .option("maxRecordsPerFile", 1_000_000)
       .option("ignoreNullFields", "false")
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .option("timeZone", "UTC")
       .option("encoding", "UTF-8")
       .json(path))
