"""Production sources stored as tables: declared schemas and a tolerant reader.

Each of the four production layouts is read with its declared schema, so a
drifted or missing file fails at plan time instead of silently inferring
types. A source that cannot be read is skipped and reported; the run fails
only when no source remains.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

_S = T.StringType()
_TS = T.TimestampType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


_LOAD_COLS = (("archivo", _S), ("cargado", _TS), ("fila", _L))

# Historical unconventional file: typed ids, periods and volumes.
HIST_SCHEMA = _schema(
    ("idpozo", _L), ("sigla", _S), ("empresa", _S), ("anio", _I), ("mes", _I),
    ("prod_pet", _D), ("prod_gas", _D), ("prod_agua", _D), ("tef", _D),
    ("cuenca", _S), ("formacion", _S), ("sub_tipo_recurso", _S), ("provincia", _S),
    ("areayacimiento", _S), ("observaciones", _S), *_LOAD_COLS,
)
# Yearly files: everything as delivered text.
ANNUAL_SCHEMA = _schema(
    ("id_pozo", _S), ("operadora", _S), ("periodo", _S),
    ("produccion_petroleo", _S), ("produccion_gas", _S), ("produccion_agua", _S),
    ("cuenca", _S), ("formacion", _S), ("tiporecurso", _S), ("campo", _S), *_LOAD_COLS,
)
# Registry keyed by well name.
SIGLA_SCHEMA = _schema(
    ("sigla", _S), ("empresa", _S), ("anio_mes", _S), ("pet_m3", _S), ("gas", _S),
    ("agua", _S), ("cuenca", _S), ("tipo_recurso", _S), ("yac", _S), *_LOAD_COLS,
)
# Operator spreadsheets: free-form dates, no basin, water or field.
FREE_SCHEMA = _schema(
    ("pozoid", _S), ("empresa", _S), ("fecha", _S), ("petroleo", _S), ("gas_mm3", _S),
    ("formacion", _S), *_LOAD_COLS,
)
SOURCE_FILES_SCHEMA = _schema(
    ("archivo", _S), ("prioridad", _I), ("tabla", _S), ("separador", _S), ("ruta", _S),
    ("publicado", _TS),
)
HOLDING_RULES_SCHEMA = _schema(
    ("pattern_id", _I), ("rule_order", _I), ("holding", _S), ("pattern", _S),
)
COMPLETIONS_SCHEMA = _schema(
    ("idpozo", _L), ("sigla", _S), ("x_m", _D), ("y_m", _D), ("rama_horizontal_m", _D), ("etapas", _I),
    ("arena_tn", _D), ("terminado", _TS),
)
CSV_LINES_SCHEMA = _schema(("archivo", _S), ("linea", _L), ("texto", _S))

PRODUCTION_SCHEMAS: dict[str, T.StructType] = {
    "prod_hist": HIST_SCHEMA,
    "prod_annual": ANNUAL_SCHEMA,
    "prod_sigla": SIGLA_SCHEMA,
    "prod_free": FREE_SCHEMA,
}
REFERENCE_SCHEMAS: dict[str, T.StructType] = {
    "source_files": SOURCE_FILES_SCHEMA,
    "holding_rules": HOLDING_RULES_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "well_completions": COMPLETIONS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of a folder with its declared schema."""
    schema = PRODUCTION_SCHEMAS.get(name) or REFERENCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


@dataclass
class Sources:
    """The production sources that could be read, plus the two rule tables."""

    production: dict[str, DataFrame]
    source_files: DataFrame
    holding_rules: DataFrame | None = None
    skipped: dict[str, str] = field(default_factory=dict)

    def absent(self) -> dict[str, list[str]]:
        """The declared columns that each source was delivered without."""
        found = {
            name: [c for c in PRODUCTION_SCHEMAS[name].names if c not in df.columns]
            for name, df in self.production.items()
        }
        return {name: columns for name, columns in found.items() if columns}

    def require_any(self) -> None:
        if not self.production:
            raise RuntimeError(f"no production source could be read: {self.skipped}")


def read_sources(
    spark: SparkSession,
    folder: str,
    names: tuple[str, ...] = tuple(PRODUCTION_SCHEMAS),
    with_rules: bool = True,
) -> Sources:
    """Read the production tables of a folder, skipping unreadable and empty ones.

    `skipped` says why for each. Only a first row is read here; the rest is
    scanned by whatever query is built on top.
    """
    production: dict[str, DataFrame] = {}
    skipped: dict[str, str] = {}
    for name in names:
        try:
            df = read_table(spark, folder, name)
            found = {c.lower() for c in spark.read.parquet(table_path(folder, name)).columns}
            # Only what this delivery has: an absent column is not one full of NULLs.
            df = df.select(*(c for c in df.columns if c.lower() in found))
            if df.isEmpty():
                raise ValueError(f"{name} has no rows")
            production[name] = df
        except Exception as exc:  # a broken source must not stop the others
            log.warning("skipping source %s: %s", name, exc)
            skipped[name] = str(exc)
    sources = Sources(
        production=production,
        source_files=read_table(spark, folder, "source_files"),
        holding_rules=read_table(spark, folder, "holding_rules") if with_rules else None,
        skipped=skipped,
    )
    sources.require_any()
    return sources
