"""Shared fixtures: one local Spark session, the sample folders and DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from wellspark.sources.tables import PRODUCTION_SCHEMAS, Sources

TABLES = (
    "prod_hist", "prod_annual", "prod_sigla", "prod_free", "source_files", "holding_rules",
    "csv_lines", "csv_files", "well_completions",
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("wellspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="wellspark-test-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
        except (TypeError, ValueError):
            return v
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    recs = [tuple(_norm(x) for x in r) for r in df.itertuples(index=False, name=None)]
    return sorted(recs, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame):
    """Equal multisets of rows; floats within what a sum in another order may differ by."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"row counts differ: {len(g)} != {len(w)}"
    for rg, rw in zip(g, w):
        for name, a, b in zip(got.columns, rg, rw):
            assert _close(a, b), f"column {name}: {a!r} != {b!r}\n{rg}\n{rw}"


#: Source files of made-up production rows, in deduplication order.
SOURCE_OF = {"prod_hist": "hist", "prod_annual": "anual", "prod_sigla": "siglas", "prod_free": "planillas"}


def made_sources(spark, **tables: list[dict]) -> Sources:
    """Production sources holding the given rows, all in the play unless a row says otherwise."""
    production = {}
    for name, rows in tables.items():
        schema = PRODUCTION_SCHEMAS[name]
        usual = {"archivo": SOURCE_OF[name], "cargado": dt.datetime(2024, 1, 1), "cuenca": "NEUQUINA", "formacion": "VACA MUERTA", "tipo_recurso": "NO CONVENCIONAL"}
        filled = [{**usual, "fila": k, **row} for k, row in enumerate(rows)]
        production[name] = spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in filled], schema)
    files = [(file, k) for k, file in enumerate(SOURCE_OF.values())]
    return Sources(production, spark.createDataFrame(files, "archivo string, prioridad int"))
