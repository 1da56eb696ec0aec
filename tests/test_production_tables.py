"""The published tables of ten made-up rows, with every value worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import made_sources
from wellspark.functions.holdings import rules_from_defaults
from wellspark.operators.canonical import canonical_rows
from wellspark.plans import production as prod
from wellspark.plans import quality
from wellspark.plans.fact import plan_fact
from wellspark.sources.sinks import read_lines, write_csv

#: id, operator, period, oil, gas, water, field. A barrel count is oil * 6.29 + gas * 5886, rounded.
ROWS = [
    ("1", "YPF S.A.", "202301", 100, 1, 100, "F1"),  # 6515 barrels, half water, gas-oil ratio 10
    ("1", "YPF S.A.", "202302", 200, 0, 0, "F1"),  # 1258
    ("2", "VISTA", "202301", 50, 0, 150, "F1"),  # 314.5, rounded to even: 314
    ("3", "VISTA", "202301", 0, 0, 0, "F2"),
    ("4", "YPF S.A.", "202403", 50, 0, 0, "F2"),  # 314
    ("5", None, "202403", 1, 0, 0, "F2"),  # 6
    ("6", "SHELL", "202403", -10, 0, 20, "F2"),  # -63, and 200 % water
    ("7", "YPF S.A.", "soon", 0, 0, 0, "F2"),
    (None, "PAMPA", "202302", 10, 0, 0, "F2"),  # 63
    ("8", "PAMPA", "203001", 0, 0, 0, "F2"),
]
JANUARY, FEBRUARY, MARCH, FUTURE = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2024, 3, 1), dt.date(2030, 1, 1)
PLAY = "VACA MUERTA"


@pytest.fixture(scope="module")
def fact(spark):
    names = ("id_pozo", "operadora", "periodo", "produccion_petroleo", "produccion_gas", "produccion_agua", "campo")
    rows = [dict(zip(names, (v if v is None else str(v) for v in row))) for row in ROWS]
    return plan_fact(made_sources(spark, prod_annual=rows), rules_from_defaults()).fact.cache()


def rows_of(df, *columns) -> set[tuple]:
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_monthly_production(fact):
    assert rows_of(prod.monthly_production(fact), "anio_mes", "empresa_grupo", "petroleo_m3", "gas_mm3", "agua_m3", "boe", "pozos_activos") == {
        ("2023-01", "YPF", 100.0, 1.0, 100.0, 6515.0, 1), ("2023-01", "Vista Energy", 50.0, 0.0, 150.0, 314.0, 2),
        ("2023-02", "YPF", 200.0, 0.0, 0.0, 1258.0, 1), ("2023-02", "Pampa Energía", 10.0, 0.0, 0.0, 63.0, 0),
        ("2024-03", "YPF", 50.0, 0.0, 0.0, 314.0, 1), ("2024-03", "Nan", 1.0, 0.0, 0.0, 6.0, 1),
        ("2024-03", "Shell", -10.0, 0.0, 20.0, -63.0, 1), ("2030-01", "Pampa Energía", 0.0, 0.0, 0.0, 0.0, 1),
    }


def test_field_production(fact):
    assert rows_of(prod.field_production(fact), "yacimiento", "empresa_grupo", "anio", "petroleo_m3", "gas_mm3", "boe", "pozos") == {
        ("F1", "YPF", 2023, 300.0, 1.0, 7773.0, 1), ("F1", "Vista Energy", 2023, 50.0, 0.0, 314.0, 1),
        ("F2", "Vista Energy", 2023, 0.0, 0.0, 0.0, 1), ("F2", "Pampa Energía", 2023, 10.0, 0.0, 63.0, 0),
        ("F2", "YPF", 2024, 50.0, 0.0, 314.0, 1), ("F2", "Nan", 2024, 1.0, 0.0, 6.0, 1),
        ("F2", "Shell", 2024, -10.0, 0.0, -63.0, 1), ("F2", "Pampa Energía", 2030, 0.0, 0.0, 0.0, 1),
    }


LIFETIMES = {
    ("1", "YPF", "F1", 300.0, 1.0, 7773.0, 2, JANUARY, FEBRUARY), ("2", "Vista Energy", "F1", 50.0, 0.0, 314.0, 1, JANUARY, JANUARY),
    ("3", "Vista Energy", "F2", 0.0, 0.0, 0.0, 1, JANUARY, JANUARY), ("4", "YPF", "F2", 50.0, 0.0, 314.0, 1, MARCH, MARCH),
    ("5", "Nan", "F2", 1.0, 0.0, 6.0, 1, MARCH, MARCH), ("6", "Shell", "F2", -10.0, 0.0, -63.0, 1, MARCH, MARCH),
    ("7", "YPF", "F2", 0.0, 0.0, 0.0, 1, None, None), ("8", "Pampa Energía", "F2", 0.0, 0.0, 0.0, 1, FUTURE, FUTURE),
}


def test_lifetime_totals_and_top_wells(fact):
    lifetime = prod.well_lifetime_totals(fact)
    columns = ["pozo_id", "empresa_grupo", "yacimiento", "petroleo_total_m3", "gas_total_mm3", "boe_acumulado", "meses_activo", "primer_mes", "ultimo_mes"]
    assert rows_of(lifetime, *columns) == LIFETIMES
    # Wells 2 and 4 tie, and so do 3, 7 and 8: the smaller id comes first.
    assert rows_of(prod.top_wells(lifetime, 5), "rank", "pozo_id", "boe_acumulado") == {
        (1, "1", 7773.0), (2, "2", 314.0), (3, "4", 314.0), (4, "5", 6.0), (5, "3", 0.0),
    }


def test_well_efficiency(fact):
    columns = ["pozo_id", "yacimiento", "water_cut_prom", "gor_prom", "petroleo_prom_m3", "meses", "etapa_pozo"]
    assert rows_of(prod.well_efficiency(fact), *columns) == {
        ("1", "F1", 25.0, 5.0, 150.0, 2, "Temprano (<30%)"), ("2", "F1", 75.0, 0.0, 50.0, 1, "Maduro (>60%)"),
        ("4", "F2", 0.0, 0.0, 50.0, 1, "Temprano (<30%)"), ("5", "F2", 0.0, 0.0, 1.0, 1, "Temprano (<30%)"),
    }


def test_market_share(fact):
    assert rows_of(prod.market_share(fact), "anio", "empresa_grupo", "boe", "market_share_pct", "anio_parcial") == {
        (2023, "YPF", 7773.0, 95.37, True), (2023, "Vista Energy", 314.0, 3.85, True), (2023, "Pampa Energía", 63.0, 0.77, True),
        (2024, "YPF", 314.0, 122.18, True), (2024, "Nan", 6.0, 2.33, True), (2024, "Shell", -63.0, -24.51, True),
        (2030, "Pampa Energía", 0.0, None, True),
    }


def test_dataset_summary(fact):
    assert tuple(prod.dataset_summary(fact).first()) == ("2023-01", "2030-01", 10, 8, 5, 2)


def test_quality_report(fact):
    found = {r.chequeo: (r.registros_afectados, r.pct_del_total) for r in quality.data_quality_report(fact, "2026-07-01").collect()}
    # Barrels by month: 6829, 1321, 257, 0, and 0 without a date. Three months fall by over half.
    assert found == {
        "produccion_negativa": (1, 10.0), "fecha_futura": (1, 10.0), "fecha_invalida": (1, 10.0), "sin_empresa": (1, 10.0),
        "sin_pozo_id": (1, 10.0), "water_cut_invalido": (1, 10.0), "salto_mensual_brusco": (3, 30.0),
    }
    for rule, (count, _) in found.items():
        if rule in quality.ROW_RULES:
            assert quality.dq_single(fact, rule, "n", "2026-07-01").first().n == count


def test_written_rows_are_in_published_order(spark, fact, tmp_path):
    monthly = prod.monthly_production(fact).select("anio_mes", "empresa_grupo", "boe")
    assert write_csv(monthly, f"{tmp_path}/one", ["anio_mes", "empresa_grupo"]) == 8
    want = [
        "﻿anio_mes,empresa_grupo,boe", "2023-01,Vista Energy,314.0", "2023-01,YPF,6515.0", "2023-02,Pampa Energía,63.0", "2023-02,YPF,1258.0",
        "2024-03,Nan,6.0", "2024-03,Shell,-63.0", "2024-03,YPF,314.0", "2030-01,Pampa Energía,0.0",
    ]
    assert [r.texto for r in read_lines(spark, f"{tmp_path}/one").orderBy("linea").collect()] == want
    assert write_csv(monthly.repartition(4), f"{tmp_path}/many", ["anio_mes", "empresa_grupo"], single_file=False) == 8
    parts = [p.read_text("utf-8").splitlines() for p in sorted((tmp_path / "many").glob("part-*"))]
    assert [line for part in parts for line in part[1:]] == want[1:]


def test_sources_are_united_by_column(spark):
    sources = made_sources(
        spark,
        prod_hist=[{"idpozo": 1, "anio": 2024, "mes": 1, "prod_pet": 1.0, "prod_agua": None, "provincia": " Neuquén "}],
        prod_free=[{"pozoid": "2", "fecha": "mar-2024", "petroleo": "x", "gas_mm3": "5"}] * 2,
    )
    columns = ["prioridad", "archivo", "pozo_id", "fecha", "cuenca", "yacimiento", "provincia", "petroleo_m3", "gas_mm3", "agua_m3"]
    assert sorted(map(tuple, canonical_rows(sources).select(*columns).collect())) == [
        (0, "hist", "1", dt.date(2024, 1, 1), "NEUQUINA", None, "NEUQUÉN", 1.0, 0.0, 0.0),
        *[(3, "planillas", "2", None, None, None, None, 0.0, 5.0, None)] * 2,
    ]
