"""Survey files as headed CSV: reading with the declared schema, writing in a fixed column order.

Reading never infers a schema. Text columns turn the usual null tokens
(empty, NA, NaN) into null; everything else, Hebrew and other Unicode text
included, is kept as written. Rows that do not fit the declared types are
kept apart with their line text instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ornispark.functions.columns import blank_to_null
from ornispark.schema import SURVEY_SCHEMA
from ornispark.sources import model_store as store

#: Rows of a survey file, about 60 MB.
ROWS_PER_FILE = 200_000
#: Bytes of a file from which on several tasks read it, if every record is one line.
SHARED_FROM = 128 << 20
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _is_whole_record(line: Column) -> Column:
    """Whether a line, known to begin a record, surely ends it too: all its quotes enclose whole fields."""
    text = F.regexp_replace(line, r"\r\z", "")
    unquoted = F.regexp_replace(F.replace(text, F.lit('""'), F.lit("")), '(?<![^,])"[^"]*"(?![^,])', "")
    return ~unquoted.rlike(r'["\r]') & ~text.rlike(r"^\s+$")


def _shared(spark: SparkSession, path: str, encoding: str) -> Column:
    """Which files several tasks can read: large ones in which every line is a whole record."""
    if encoding.upper().startswith(("UTF-16", "UTF-32")):
        return F.lit(False)
    large, file = F.col("_metadata.file_size") >= SHARED_FROM, F.col("_metadata.file_path")
    lines = spark.read.option("lineSep", "\n").text(path).filter(large)
    broken = lines.filter(~_is_whole_record(F.col("value"))).select(file.alias("file")).distinct().collect()
    return large & ~file.isin([row.file for row in broken])


def read_csv(spark: SparkSession, path: str, schema: T.StructType = SURVEY_SCHEMA,
             encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """(rows in the declared schema, rejected rows) of headed CSV files.

    Columns are read by position, so a byte-order mark before the header is
    harmless. A line with a value that does not convert, or with too few or too
    many fields, is rejected whole: `line` holds its text as written. Quoted line
    breaks are allowed, but one task reads the whole of a file that has them;
    other large files are shared among tasks. Charsets other than Unicode, Latin-1
    and ASCII, such as windows-1255, need `spark.sql.legacy.javaCharsets` set to true.
    """
    reader = (spark.read.schema(T.StructType([*schema.fields, T.StructField("_line", T.StringType())]))
              .option("header", True).option("escape", '"')
              .option("encoding", encoding).option("enforceSchema", True)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_line")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    shared = _shared(spark, path, encoding)
    raw = reader.option("multiLine", True).csv(path).filter(~shared).unionByName(
        reader.option("multiLine", False).csv(path).filter(shared))
    # Spark only converts the columns that a query uses. This condition, always true, uses them all, so
    # that a line is judged by every value, whichever columns are selected later.
    raw = raw.filter(F.hash(*[f.name for f in schema.fields]) >= -(1 << 31))
    good = raw.filter(F.col("_line").isNull()).select(*[
        blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])
    return good, raw.filter(F.col("_line").isNotNull()).select(schema.fields[0].name, F.col("_line").alias("line"))


def ingest_csv(spark: SparkSession, path: str, root: str, encoding: str = "UTF-8") -> DataFrame:
    """Writes the rows of survey files and, as `rejected_lines`, what could not be read; returns the rows."""
    rows, rejects = read_csv(spark, path, encoding=encoding)
    store.write_table(spark, rejects, root, "rejected_lines")
    store.write_table(spark, rows, root, "survey_rows")
    return store.read_table(spark, root, "survey_rows")


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Writes headed CSV in a fixed column order; nulls as empty fields, text quoted where needed.

    The header is written even when there are no rows. One task reads a whole
    file, so files are kept to ROWS_PER_FILE rows.
    """
    cols = columns or df.columns
    (df.select(*cols).write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", ROWS_PER_FILE).option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(path))


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads headed CSV back with every column as text; empty fields are null."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
