"""Harmonize the four production layouts into one canonical row set.

Each source is normalized on its own (narrow, fused into the scan stage) and
the results are unioned by name. A text dimension the source has is cleaned
and its NULLs become 'NAN'; a dimension the source lacks stays NULL. The play
filter relies on that difference to test only the columns a source has. A
source without its well id or period column keeps its rows, with a NULL there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.dates import date_from_year_month, parse_free_period
from wellspark.functions.numbers import measure_or_zero, parse_measure_text
from wellspark.functions.text import canonical_well_id, clean_dimension
from wellspark.sources.tables import Sources

CANONICAL_COLUMNS: tuple[str, ...] = (
    "prioridad", "archivo", "fila", "pozo_id", "fecha", "empresa", "cuenca",
    "yacimiento", "formacion", "tipo_recurso", "provincia",
    "petroleo_m3", "gas_mm3", "agua_m3",
)
# Columns of the historical file carried unchanged into the fact table only.
PASS_THROUGH_COLUMNS: tuple[str, ...] = ("sigla", "tef", "areayacimiento", "observaciones")
DIMENSIONS: tuple[str, ...] = (
    "empresa", "cuenca", "yacimiento", "formacion", "tipo_recurso", "provincia",
)

# Column of a source table whose wells have been identified already; it replaces the source's id.
RESOLVED_ID = "pozo_id_resuelto"


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _null_dbl() -> Column:
    return F.lit(None).cast("double")


def priority_map(source_files: DataFrame) -> dict[str, int]:
    """archivo -> prioridad of the source list (0 wins deduplication)."""
    rows = source_files.select("archivo", "prioridad").collect()
    return {r["archivo"]: r["prioridad"] for r in rows if r["archivo"] is not None}


def priority_of(archivo: Column, priorities: dict[str, int]) -> Column:
    """Priority of a row's file as a literal map lookup (no join)."""
    if not priorities:
        return F.lit(None).cast("int")
    pairs = [F.lit(x) for kv in sorted(priorities.items()) for x in kv]
    return F.element_at(F.create_map(*pairs), archivo).cast("int")


def period_per_file_rule(period: Column) -> Column:
    """Period of a yearly or registry file.

    Such a file is read as 'yyyyMM' (or 'yyyy-MM') when every value of the
    file has that shape, else every value goes through the free-form list.
    The list contains both layouts and no earlier layout of the list can read
    a six-digit or 'dddd-dd' value, so each value parses to the same date
    either way: the per-file decision needs no file-wide pass and the rule
    stays a row-local expression (which also works on streams).
    """
    return parse_free_period(period)


def _own(df: DataFrame, name: str) -> Column | None:
    """A column of a source, or None if this delivery lacks it."""
    return F.col(name) if name in df.columns else None


def _or_null(df: DataFrame, name: str, kind: str = "string") -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(kind)


def _dims(**present: Column | None) -> dict[str, Column]:
    out = {}
    for name in DIMENSIONS:
        col = present.get(name)
        out[name] = clean_dimension(col) if col is not None else _null_str()
    return out


def _canonical(
    df: DataFrame,
    priorities: dict[str, int],
    pozo_id: Column,
    fecha: Column,
    dims: dict[str, Column],
    oil: Column,
    gas: Column,
    water: Column,
    passthrough: dict[str, Column] | None = None,
) -> DataFrame:
    passthrough = passthrough or {}
    if RESOLVED_ID in df.columns:
        pozo_id = F.col(RESOLVED_ID)
    cols = [
        priority_of(F.col("archivo"), priorities).alias("prioridad"),
        F.col("archivo"),
        F.col("fila"),
        pozo_id.alias("pozo_id"),
        fecha.alias("fecha"),
        *[dims[name].alias(name) for name in DIMENSIONS],
        oil.alias("petroleo_m3"),
        gas.alias("gas_mm3"),
        water.alias("agua_m3"),
        F.col("cargado"),
        F.col("sigla_pt").alias("sigla") if "sigla_pt" in df.columns else _null_str().alias("sigla"),
        passthrough.get("tef", _null_dbl()).alias("tef"),
        passthrough.get("areayacimiento", _null_str()).alias("areayacimiento"),
        passthrough.get("observaciones", _null_str()).alias("observaciones"),
    ]
    return df.select(*cols)


def hist_rows(df: DataFrame, priorities: dict[str, int]) -> DataFrame:
    """Historical file: year + month columns, typed volumes, pass-through columns."""
    df = df.withColumn("sigla_pt", _or_null(df, "sigla"))
    return _canonical(
        df,
        priorities,
        # A typed integer id is already plain digits.
        pozo_id=_or_null(df, "idpozo").cast("string"),
        fecha=date_from_year_month(_or_null(df, "anio", "int"), _or_null(df, "mes", "int")),
        dims=_dims(
            empresa=_own(df, "empresa"),
            cuenca=_own(df, "cuenca"),
            formacion=_own(df, "formacion"),
            tipo_recurso=_own(df, "sub_tipo_recurso"),
            provincia=_own(df, "provincia"),
        ),
        oil=measure_or_zero(_or_null(df, "prod_pet", "double")),
        gas=measure_or_zero(_or_null(df, "prod_gas", "double")),
        water=measure_or_zero(_or_null(df, "prod_agua", "double")),
        passthrough={
            "tef": _or_null(df, "tef", "double"),
            "areayacimiento": _or_null(df, "areayacimiento"),
            "observaciones": _or_null(df, "observaciones"),
        },
    )


def annual_rows(df: DataFrame, priorities: dict[str, int]) -> DataFrame:
    """Yearly files: 'YYYYMM' periods, volumes as text."""
    return _canonical(
        df,
        priorities,
        pozo_id=canonical_well_id(_or_null(df, "id_pozo")),
        fecha=period_per_file_rule(_or_null(df, "periodo")),
        dims=_dims(
            empresa=_own(df, "operadora"),
            cuenca=_own(df, "cuenca"),
            yacimiento=_own(df, "campo"),
            formacion=_own(df, "formacion"),
            tipo_recurso=_own(df, "tiporecurso"),
        ),
        oil=parse_measure_text(_or_null(df, "produccion_petroleo")),
        gas=parse_measure_text(_or_null(df, "produccion_gas")),
        water=parse_measure_text(_or_null(df, "produccion_agua")),
    )


def sigla_rows(df: DataFrame, priorities: dict[str, int]) -> DataFrame:
    """Registry by well name: 'YYYY-MM' periods, volumes as text."""
    return _canonical(
        df,
        priorities,
        pozo_id=canonical_well_id(_or_null(df, "sigla")),
        fecha=period_per_file_rule(_or_null(df, "anio_mes")),
        dims=_dims(
            empresa=_own(df, "empresa"),
            cuenca=_own(df, "cuenca"),
            yacimiento=_own(df, "yac"),
            tipo_recurso=_own(df, "tipo_recurso"),
        ),
        oil=parse_measure_text(_or_null(df, "pet_m3")),
        gas=parse_measure_text(_or_null(df, "gas")),
        water=parse_measure_text(_or_null(df, "agua")),
    )


def free_rows(df: DataFrame, priorities: dict[str, int]) -> DataFrame:
    """Operator spreadsheets: free-form dates, no basin, field or water."""
    return _canonical(
        df,
        priorities,
        pozo_id=canonical_well_id(_or_null(df, "pozoid")),
        fecha=parse_free_period(_or_null(df, "fecha")),
        dims=_dims(empresa=_own(df, "empresa"), formacion=_own(df, "formacion")),
        oil=parse_measure_text(_or_null(df, "petroleo")),
        gas=parse_measure_text(_or_null(df, "gas_mm3")),
        water=_null_dbl(),
    )


NORMALIZERS = {
    "prod_hist": hist_rows,
    "prod_annual": annual_rows,
    "prod_sigla": sigla_rows,
    "prod_free": free_rows,
}


#: The column of each source that holds its fields.
FIELD_COLUMNS = {"prod_annual": "campo", "prod_sigla": "yac"}


def has_field_column(sources: Sources) -> bool:
    """Whether any source that could be read names the field of its wells."""
    return any(FIELD_COLUMNS.get(name) in df.columns for name, df in sources.production.items())


def canonical_rows_full(sources: Sources) -> DataFrame:
    """All sources in canonical form, with cargado and pass-through columns.

    Repeats are kept; row order is carried by (prioridad, fila).
    """
    priorities = priority_map(sources.source_files)
    parts = [NORMALIZERS[name](df, priorities) for name, df in sources.production.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def canonical_rows(sources: Sources) -> DataFrame:
    """The canonical row set: one row per input row of every readable source."""
    return canonical_rows_full(sources).select(*CANONICAL_COLUMNS)
