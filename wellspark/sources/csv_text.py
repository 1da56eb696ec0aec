"""Raw CSV extracts held as text lines (archivo, linea, texto), parsed on Spark.

Each file's header is line 1. The separator is sniffed from the header alone,
fields are split with a quote-aware pattern, and header names are mapped to
canonical columns by the ordered alias lists. Everything is native column
expressions: the only shuffles are one small per-file aggregate and the
dedup of the consolidation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.config import COLUMN_ALIASES, MISSING_CELLS, PlayRules
from wellspark.functions.dates import date_from_year_month, parse_free_period
from wellspark.functions.holdings import Rule
from wellspark.functions.numbers import parse_measure_text
from wellspark.functions.text import canonical_well_id, clean_dimension, strip_ws
from wellspark.operators.canonical import DIMENSIONS
from wellspark.operators.consolidate import dedup_well_month, enrich, filter_play

BOM = "﻿"


def split_quoted(text: Column, sep: Column | str) -> Column:
    """Split a CSV line on `sep` outside double quotes; unwrap quoted fields.

    A field wrapped in double quotes may contain the separator, and a doubled
    quote inside it stands for one quote. Fields are not trimmed. A quote
    inside a field that does not start with one is an ordinary character.
    """
    sep_col = F.lit(sep) if isinstance(sep, str) else sep
    # Every field with the separator before it, read once from left to right:
    # the possessive parts never go back, whatever the line's length.
    pattern = F.concat(
        sep_col, F.lit('(?:"(?:[^"]++|"")*+")?+[^'), sep_col, F.lit("]*+")
    )
    raw = F.regexp_extract_all(F.concat(sep_col, text), pattern, F.lit(0))
    return F.transform(
        F.transform(raw, lambda f: F.substr(f, F.lit(2))),
        lambda f: F.when(
            f.rlike(r'^"(?s:.*)"$'),
            F.regexp_replace(F.regexp_replace(f, r'^"|"$', ""), '""', '"'),
        ).otherwise(f),
    )


def _field_count(text: Column, sep: str) -> Column:
    return F.size(split_quoted(text, sep))


def detect_separator(header: Column) -> Column:
    """';' when the header has at most 3 comma fields and more than 3 semicolon fields."""
    return F.when(
        (_field_count(header, ",") <= 3) & (_field_count(header, ";") > 3), F.lit(";")
    ).otherwise(F.lit(","))


def normalize_header_name(name: Column) -> Column:
    """Header name without byte-order mark, stripped and lower-cased (inner spaces stay)."""
    return F.lower(strip_ws(F.regexp_replace(name, "^" + BOM, "")))


def scan_files(lines: DataFrame) -> DataFrame:
    """One row per file: separator, normalized header names and data line count.

    The header comes from line 1 only, without its byte-order mark (which may
    stand before a quoted name); data lines are counted, not read.
    """
    headers = lines.where(F.col("linea") == 1).groupBy("archivo").agg(
        F.max(F.regexp_replace("texto", "^" + BOM, "")).alias("_header")
    )
    counts = lines.groupBy("archivo").agg(F.count_if(F.col("linea") > 1).alias("filas"))
    per_file = counts.join(headers, "archivo", "left")
    sep = detect_separator(F.col("_header"))
    return per_file.select(
        "archivo",
        sep.alias("separador"),
        F.transform(split_quoted(F.col("_header"), sep), normalize_header_name).alias("columnas"),
        "filas",
    )


def parse_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every data line split into text fields under its file's separator."""
    data = lines.where(F.col("linea") > 1).join(
        files.select("archivo", "separador"), "archivo"
    )
    campos = split_quoted(F.col("texto"), F.col("separador"))
    return data.select(
        "archivo", "linea", campos.alias("campos"), F.size(campos).cast("int").alias("n_campos")
    )


def alias_origin(columns: Column, canonical: str, accepted: tuple[str, ...]) -> Column:
    """Header name that becomes `canonical`: the canonical name itself when the
    file already has it, else the first accepted name present; NULL if none."""
    present = [F.when(F.array_contains(columns, F.lit(a)), F.lit(a)) for a in accepted]
    return F.when(F.array_contains(columns, F.lit(canonical)), F.lit(canonical)).otherwise(
        F.coalesce(*present) if present else F.lit(None).cast("string")
    )


def resolve_aliases(files: DataFrame, aliases=COLUMN_ALIASES) -> DataFrame:
    """One row per (archivo, canonica) that a file's header resolves, with its origin name."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("canonica"), alias_origin(F.col("columnas"), c, acc).alias("origen"))
            for c, acc in aliases
        ]
    )
    return (
        files.select("archivo", F.explode(pairs).alias("p"))
        .select("archivo", "p.canonica", "p.origen")
        .where(F.col("origen").isNotNull())
    )


def _origins(files: DataFrame, aliases=COLUMN_ALIASES) -> DataFrame:
    """Per file and canonical column, the header position holding it (0 if none)."""
    cols = [
        F.array_position(F.col("columnas"), alias_origin(F.col("columnas"), c, acc)).alias(f"_i_{c}")
        for c, acc in aliases
    ]
    return files.select("archivo", "columnas", *cols)


def missing_as_null(cell: Column) -> Column:
    """The text of a CSV cell, NULL for the spellings of "no value"."""
    return F.when(~cell.isin(*MISSING_CELLS), cell)


def _field(name: str) -> Column:
    """Text of canonical column `name` on a line; NULL when it is missing or the file lacks it."""
    idx = F.col(f"_i_{name}")
    return missing_as_null(F.when(idx > 0, F.try_element_at(F.col("campos"), idx.cast("int"))))


def _others(aliases) -> Column:
    """The cells of columns without a canonical name, by header; of equal headers the first counts."""
    used = F.array(*(F.coalesce(f"_i_{name}", F.lit(0)) for name, _ in aliases))
    names = F.transform("columnas", lambda name, i: F.struct(name.alias("name"), (i + 1).alias("at")))
    own = F.filter(
        names,
        lambda c: (c["name"] != "") & ~F.array_contains(used, c["at"].cast("long")) & (F.array_position("columnas", c["name"]) == c["at"]),
    )
    return F.map_from_entries(F.transform(own, lambda c: F.struct(c["name"], missing_as_null(F.try_element_at("campos", c["at"])))))


def _present(name: str) -> Column:
    return F.col(f"_i_{name}") > 0


def canonical_fields(field, present) -> list[Column]:
    """Canonical columns from named text fields.

    `field(name)` gives the text of canonical column `name` (NULL where the
    file lacks it) and `present(name)` whether the file has that column; a
    column a file lacks stays NULL, a present one is cleaned like the tables.
    """
    period = F.when(present("periodo"), parse_free_period(field("periodo"))).otherwise(
        date_from_year_month(field("anio").try_cast("int"), field("mes_num").try_cast("int"))
    )
    dims = [
        F.when(present(d), clean_dimension(field(d))).otherwise(F.lit(None).cast("string")).alias(d)
        for d in DIMENSIONS
    ]

    def measure(name: str) -> Column:
        return F.when(present(name), parse_measure_text(field(name))).otherwise(
            F.lit(None).cast("double")
        )

    return [
        F.when(present("pozo_id"), canonical_well_id(field("pozo_id"))).alias("pozo_id"),
        period.alias("fecha"),
        *dims,
        measure("petroleo_m3").alias("petroleo_m3"),
        measure("gas_mm3").alias("gas_mm3"),
        measure("agua_m3").alias("agua_m3"),
    ]


def file_order() -> list[Column]:
    """Files rank by name: the first file in name order wins deduplication."""
    return [F.col("archivo").asc(), F.col("fila").asc()]


def csv_canonical_rows(lines: DataFrame, aliases=COLUMN_ALIASES) -> DataFrame:
    """Canonical rows of every raw CSV file, fila = line number.

    Files rank by name, so no priority number is needed: deduplication
    orders by (archivo, fila) directly (`file_order`), and prioridad is NULL.
    """
    files = scan_files(lines)
    rows = parse_rows(lines, files).join(_origins(files, aliases), "archivo")
    return rows.select(
        F.lit(None).cast("int").alias("prioridad"),
        "archivo",
        F.col("linea").alias("fila"),
        *canonical_fields(_field, _present),
        _others(aliases).alias("otros"),
    )


def csv_to_fact(lines: DataFrame, rules: list[Rule], play: PlayRules = PlayRules()) -> DataFrame:
    """Whole consolidation on raw CSV text: parse, map, normalize, filter, dedup, enrich."""
    canonical = csv_canonical_rows(lines)
    return enrich(dedup_well_month(filter_play(canonical, play), file_order()), rules)
