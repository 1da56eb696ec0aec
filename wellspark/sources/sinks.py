"""Sinks: CSV in the published text format, and one-object JSON.

Published CSV: UTF-8 with a byte-order mark, a header line, comma separated,
text with a comma, quote or line break double-quoted, doubles in plain
decimal digits with at least one decimal ('1078955.0', never exponent form),
booleans 'True'/'False', ISO dates, and NULL as an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"


def plain_double(col: Column) -> Column:
    """A double as plain decimal text with at least one decimal digit."""
    text = col.cast("string")
    # '-1.25E-7' is its sign, the digits 125 and the place of the point among them.
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(text, "E.*$|[-.]", ""), "(?<=.)0+$", "")
    power = F.substring_index(text, "E", -1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    fraction = F.substr(digits, power + 2)
    large = F.concat(
        sign, F.rpad(F.substr(digits, F.lit(1), power + 1), power + 1, F.lit("0")),
        F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction),
    )
    return F.when(~text.contains("E"), text).when(power < 0, small).otherwise(large)


def format_value(col: Column, dtype: T.DataType) -> Column:
    """Text of one value in the published CSV format (NULL stays NULL)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_double(col.cast("double"))
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("True")).when(~col, F.lit("False"))
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    return col.cast("string")


def quote_field(text: Column) -> Column:
    """Double-quote a field holding a comma, quote or line break; NULL becomes empty."""
    needs = text.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))


def _quote_literal(name: str) -> str:
    return f'"{name.replace(chr(34), chr(34) * 2)}"' if any(c in name for c in ',"\r\n') else name


def csv_lines(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """The file's lines as (linea, texto): the header with its byte-order mark, then rows in order.

    Numbering the rows is a global sort, meant for the small published
    tables (written as one file each).
    """
    fields = [quote_field(format_value(F.col(f.name), f.dataType)) for f in df.schema.fields]
    body = df.select(F.concat_ws(",", *fields).alias("texto"), *[F.col(c) for c in df.columns])
    numbered = body.select(
        (F.row_number().over(Window.orderBy(*order)) + 1).cast("long").alias("linea"), "texto"
    )
    header = BOM + ",".join(_quote_literal(c) for c in df.columns)
    spark = df.sparkSession
    head = spark.createDataFrame([(1, header)], "linea long, texto string")
    return head.unionByName(numbered)


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Counts rows as they are written. A sort must come before, as it reads its input twice."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def write_csv(df: DataFrame, path: str, order: list[Column | str], single_file: bool = True) -> int:
    """Write a table as published CSV, overwriting `path`; returns the number of rows.

    Small tables become one ordered part file. Large ones are written in
    parallel, one headed part per task (each part carries the byte-order mark
    and header, so every part is a valid file on its own); the parts follow
    each other in order.
    """
    if single_file:
        lines, seen = _counted(csv_lines(df, order).coalesce(1).sortWithinPartitions("linea").select("texto"))
        lines.write.mode("overwrite").option("lineSep", "\n").text(path)
        return seen.get["rows"] - 1  # without the header
    formatted = df.orderBy(*order).select(
        *[
            format_value(F.col(f.name), f.dataType).alias(BOM + f.name if i == 0 else f.name)
            for i, f in enumerate(df.schema.fields)
        ]
    )
    formatted, seen = _counted(formatted)
    (
        formatted.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )
    return seen.get["rows"]


def write_by_year(fact: DataFrame, path: str) -> DataFrame:
    """Write a table divided by anio, in place of any earlier one, and return it as written.

    Every year gets as many files as its size asks for. Rows without a year have a division of
    their own. A filter on anio reads only the folders of those years.
    """
    parts = fact.hint("rebalance", "anio").write.mode("overwrite").option("partitionOverwriteMode", "static")
    parts.partitionBy("anio").parquet(path)
    return fact.sparkSession.read.schema(fact.schema).parquet(path).select(*fact.columns)


def read_lines(spark, path: str) -> DataFrame:
    """Exact text lines of a written single-file CSV folder, numbered from 1.

    The file is read as bytes (Hadoop's line reader would drop the leading
    byte-order mark) and split on line breaks; the final empty piece after
    the last line break is not a line.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .load(path)
        .select(F.decode("content", "UTF-8").alias("text"))
    )
    lines = raw.select(F.posexplode(F.split("text", "\n", -1)).alias("pos", "texto"))
    total = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    return (
        lines.withColumn("_n", total)
        .where(~((F.col("pos") == F.col("_n") - 1) & (F.col("texto") == "")))
        .select((F.col("pos") + 1).cast("long").alias("linea"), "texto")
    )


def write_json_object(df: DataFrame, path: str) -> None:
    """Write a one-row table as a single JSON object, NULL fields kept."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)
