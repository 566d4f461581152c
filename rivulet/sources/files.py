"""Text and CSV file readers, and small literal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import empty_to_null, split_literal
from rivulet.functions.values import parse_double

CORRUPT_COLUMN = "_corrupt_record"

# Reading CSV written by rivulet.sinks.files.write_csv: an unquoted empty field is NULL and a quoted
# empty field is ''. The CSV parser hands back ``nullValue`` for an unquoted empty field, so it is
# set to a marker no real value uses, which then reads as NULL.
# A quoted value may hold line breaks.
CSV_READ_OPTIONS = {"multiLine": True, "escape": '"', "nullValue": "\u0000<null>\u0000"}


def scan_text(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row per line of every text file under ``path``, terminator removed. Only ``line_sep``
    ends a line, so a carriage return inside a line is kept."""
    return spark.read.option("lineSep", line_sep).text(path)


def scan_csv_header(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV with a header line; every column is text. NULL is an empty field, '' a quoted empty field."""
    return spark.read.options(header=True, inferSchema=False, **{**CSV_READ_OPTIONS, **options}).csv(path)


def scan_csv_infer(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV with a header and inferred types; this reads the data twice."""
    return spark.read.options(header=True, inferSchema=True, **{**CSV_READ_OPTIONS, **options}).csv(path)


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """One row per column of a CSV with a header: its place, the type that holds all its values, how
    many rows have a value, how many have none or an empty one, and the number of distinct texts.

    Equal texts of a column are counted together before they are shuffled.
    """
    text, typed = scan_csv_header(spark, path), scan_csv_infer(spark, path)
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").alias("value")) for i, c in enumerate(text.columns, 1)])
    counts = text.select(F.inline(entries)).groupBy("position", "value").count()
    filled = F.col("value") != ""
    # Type inference takes '12d' for a number.
    odd_number = filled & parse_double("value").isNull() & ~F.lower("value").isin("nan", "inf", "infinity", "-inf", "-infinity")
    stats = counts.groupBy("position").agg(
        F.sum(F.when(filled, F.col("count"))).alias("filled"), F.sum("count").alias("rows"),
        F.count_if(filled).alias("distinct_values"), F.coalesce(F.bool_or(odd_number), F.lit(False)).alias("odd"),
    )
    columns = [(f.name, i, f.dataType.simpleString()) for i, f in enumerate(typed.schema.fields, 1)]
    named = spark.createDataFrame(columns, "column_name string, position int, inferred_type string")
    inferred = F.when((F.col("inferred_type") == "double") & F.col("odd"), "string").otherwise(F.col("inferred_type"))
    zero = F.lit(0).cast("bigint")
    return named.join(stats, "position", "left").select(
        "column_name", "position", inferred.alias("inferred_type"), F.coalesce("filled", zero).alias("filled"),
        (F.coalesce("rows", zero) - F.coalesce("filled", zero)).alias("missing"),
        F.coalesce("distinct_values", zero).alias("distinct_values"),
    )


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False, **options) -> DataFrame:
    """CSV with a declared schema, in the dialect :func:`rivulet.sinks.files.write_csv` writes."""
    return spark.read.schema(schema).options(header=header, **{**CSV_READ_OPTIONS, **options}).csv(path)


def scan_csv_schema(
    spark: SparkSession, path: str, schema: T.StructType | str, strict: bool = False,
    malformed_col: str = "malformed", header: bool = False,
) -> DataFrame:
    """Headerless CSV read with a declared schema.

    Lenient mode keeps every line: a line with the wrong number of fields or a value that does not
    fit its type is flagged in ``malformed_col``; missing fields are NULL, extra fields dropped,
    unparsable values NULL. ``strict=True`` fails the job on a malformed line (also when only
    counting rows).
    """
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    reader = spark.read.option("header", header).option("escape", '"')
    with_corrupt = T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType())])
    df = reader.schema(with_corrupt).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN).csv(path)
    names = [f.name for f in schema.fields]
    # The reader only parses, and so only detects problems in, the columns a query uses. Both the
    # strict check and the malformed flag refer to every declared column, so every field is parsed
    # and the outcome does not depend on which columns the caller goes on to read.
    fields = F.concat_ws("|", *[F.coalesce(F.col(n).cast("string"), F.lit("")) for n in names])
    if strict:
        message = F.concat(F.lit("malformed CSV line: "), F.col(CORRUPT_COLUMN), F.lit(" (parsed as "), fields, F.lit(")"))
        ok = F.when(F.col(CORRUPT_COLUMN).isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
        return df.where(ok).select(*names)
    malformed = F.col(CORRUPT_COLUMN).isNotNull() | (F.length(fields) < F.lit(0))
    return df.select(*names, malformed.alias(malformed_col))


def parse_delimited(
    lines: DataFrame, delimiter: str, fields: list[tuple[str, str]], line_col: str = "value", strict: bool = False,
) -> DataFrame:
    """Split lines on a literal delimiter and take fields by position.

    ``fields`` is a list of (name, type). Empty text becomes NULL; numbers that do not parse become
    NULL. ``strict=True`` fails the job on a line with fewer fields than declared.
    """
    parts = split_literal(line_col, delimiter)
    cols = []
    for i, (name, type_name) in enumerate(fields):
        raw = empty_to_null(F.get(parts, i))
        if type_name in ("int", "bigint", "smallint", "tinyint"):
            value = F.when(raw.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(raw).try_cast(type_name))
        elif type_name == "string":
            value = raw
        else:
            value = raw.try_cast(type_name)
        cols.append(value.alias(name))
    df = lines.select(parts.alias("__parts"), *cols)
    if strict:
        check = F.when(
            F.size("__parts") < F.lit(len(fields)),
            F.raise_error(F.concat(F.lit(f"line has fewer than {len(fields)} fields: "), F.array_join("__parts", delimiter))),
        )
        df = df.where(check.isNull())
    return df.drop("__parts")


def table_from_rows(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A small literal table (lookups, test fixtures)."""
    return spark.createDataFrame(rows, schema)
