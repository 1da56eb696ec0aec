"""Production delivered as CSV files, read as files with Spark's CSV reader.

One pass over the text finds every file's header and whether quoted fields hold line breaks.
Files with the same header are then read together, with every column as text: no type inference,
so one odd value cannot change a column's type. Only files with line breaks in quotes are read
whole; all others are split, whatever their size. Header names are mapped to canonical columns by
the ordered alias lists, other columns are carried along.
"""

from __future__ import annotations

import csv
import io
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspark.config import COLUMN_ALIASES
from wellspark.sources.csv_text import BOM, canonical_fields, missing_as_null

#: Most lines that the header of a file may span.
HEADER_LINES = 50


def _split_header(header: str, sep: str) -> list[str]:
    return next(csv.reader(io.StringIO(header, newline=""), delimiter=sep), [""])


def sniff_separator(header: str) -> str:
    """';' when the header has at most 3 comma fields and more than 3 semicolon fields."""
    if len(_split_header(header, ",")) <= 3 and len(_split_header(header, ";")) > 3:
        return ";"
    return ","


def normalize_name(name: str) -> str:
    """Header name without byte-order mark, stripped and lower-cased."""
    return name.lstrip(BOM).strip().lower()


def resolve_names(columns: list[str], aliases=COLUMN_ALIASES) -> dict[str, str]:
    """Canonical column -> header name, by the ordered alias lists."""
    out = {}
    for canonical, accepted in aliases:
        chosen = next((name for name in (canonical, *accepted) if name in columns), None)
        if chosen is not None:
            out[canonical] = chosen
    return out


@dataclass(frozen=True)
class Layout:
    """What files that are read together have in common."""

    separator: str
    names: tuple[str, ...]
    whole: bool  # some quoted field holds a line break, so the files cannot be split

    def origins(self) -> dict[str, int]:
        """Canonical column -> its position in the file."""
        return {canonical: self.names.index(name) for canonical, name in resolve_names(list(self.names)).items()}

    def others(self) -> dict[str, int]:
        """Columns without a canonical name -> position. Of equal headers the first counts."""
        used = {self.names[at] for at in self.origins().values()}
        return {name: self.names.index(name) for name in self.names if name and name not in used}


@dataclass
class Delivery:
    """The readable CSV files of a folder by layout, and why the others are left out.

    Files are named by URI, as Spark shows them beside their rows.
    """

    layouts: dict[Layout, list[str]] = field(default_factory=dict)
    skipped: dict[str, str] = field(default_factory=dict)

    def other_columns(self) -> list[str]:
        return sorted({name for layout in self.layouts for name in layout.others()})


def _path(spark: SparkSession, uri: str) -> str:
    """The path that a URI names, without escapes."""
    jvm = spark._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString()


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def scan_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Find the header of every file below `folder`. Only headers and paths reach the driver."""
    reader = spark.read.option("recursiveFileLookup", "true")
    found = Delivery()
    text = reader.option("ignoreCorruptFiles", "true").text(folder).select(
        F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("line")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    text = text.where(F.trim("value") != "").withColumn("open", quotes % 2)
    order = Window.partitionBy("path").orderBy("line")
    first = text.withColumn("n", F.row_number().over(order)).where(F.col("n") <= HEADER_LINES)
    # The header ends with the first line after which every quote is closed.
    closed = F.sum("open").over(order) % 2 == 0
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    header = first.withColumn("closed", closed).withColumn("over", F.coalesce(F.max("closed").over(before), F.lit(False)))
    header = header.where(~F.col("over")).groupBy("path").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "value"))), lambda x: x["value"]), "\n").alias("header")
    )
    whole = text.groupBy("path").agg((F.max("open") > 0).alias("whole"))
    read = set()
    for row in sorted(header.join(whole, "path").collect()):
        text_of = row.header.lstrip(BOM)
        separator = sniff_separator(text_of)
        names = tuple(normalize_name(name) for name in _split_header(text_of, separator))
        found.layouts.setdefault(Layout(separator, names, row.whole), []).append(row.path)
        read.add(_path(spark, row.path))
    found.skipped = {_name(path): "the file is empty or cannot be read" for path in _listed(spark, folder) if path not in read}
    return found


def _listed(spark: SparkSession, folder: str) -> list[str]:
    """Every file below a folder, also those without a byte, which Spark's readers pass over."""
    top = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files, paths = top.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(top, True), []
    while files.hasNext():
        paths.append(files.next().getPath().toString())
    return [path for path in paths if not _name(path).startswith(("_", "."))]


def _rows(spark: SparkSession, layout: Layout, uris: list[str]) -> DataFrame:
    """Canonical rows of the files of one layout, with their `path` and the other columns as a map."""
    # Positional names avoid clashes between repeated or odd headers.
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(layout.names))])
    reader = spark.read.schema(schema).options(
        header=True, sep=layout.separator, quote='"', escape='"', encoding="UTF-8", mode="PERMISSIVE", multiLine=layout.whole
    )
    if layout.whole:
        reader = reader.option("lineSep", "\n")  # else line breaks in quotes would be rewritten
    raw = (
        reader
        .csv([re.sub(r"([\[\]{}*?\\])", r"\\\1", _path(spark, uri)) for uri in uris])
        .select("*", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("fila"))
    )
    at, others = layout.origins(), layout.others()
    if layout.whole:
        # A blank line that ends in CR LF is no record.
        rest = F.coalesce(*(F.col(name) for name in schema.names[1:]), F.lit(None).cast("string"))
        raw = raw.where(~(F.col("_c0").eqNullSafe("\r") & rest.isNull()))

    def cell(place: int) -> Column:
        text = F.col(f"_c{place}")
        # The last field of a line keeps the CR before its LF.
        return missing_as_null(F.regexp_replace(text, r"\r\z", "") if layout.whole else text)

    def text_of(name: str) -> Column:
        return cell(at[name]) if name in at else F.lit(None).cast("string")

    pairs = [x for name, place in others.items() for x in (F.lit(name), cell(place))]
    otros = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
    return raw.select(
        "path", "fila", *canonical_fields(text_of, lambda name: F.lit(name in at)), otros.alias("otros"),
        F.lit(None).cast("timestamp").alias("cargado"),
    )


def read_delivery(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Canonical rows of all files; the first file by name has priority 0.

    fila grows with the position in the file. `otros` maps every column without a canonical name
    to its text.
    """
    if not delivery.layouts:
        raise RuntimeError(f"no CSV file could be read: {delivery.skipped}")
    out = None
    for layout, uris in sorted(delivery.layouts.items(), key=lambda item: item[1]):
        part = _rows(spark, layout, uris)
        out = part if out is None else out.unionByName(part)
    uris = [uri for of in delivery.layouts.values() for uri in of]
    files = sorted((_name(_path(spark, uri)), uri) for uri in uris)
    files = spark.createDataFrame([(*file, k) for k, file in enumerate(files)], "archivo string, path string, prioridad int")
    return out.join(files, "path").drop("path")
