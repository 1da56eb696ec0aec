"""Plans over whole histories, against values worked out by hand or over all pairs."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import made_sources
from wellspark.functions.holdings import rules_from_defaults
from wellspark.plans import completions, fields, forecast, identity, wells
from wellspark.plans.fact import plan_fact
from wellspark.plans.run import publish_fact, run_outputs
from wellspark.sources.sinks import write_by_year
from wellspark.sources.tables import read_sources

UTC = dt.timezone.utc


def keyed(df) -> dict:
    return {(r.pozo_id, str(r.fecha)): r for r in df.collect()}


# --- wells known by name -----------------------------------------------------


@pytest.fixture
def named_wells(spark):
    return made_sources(
        spark,
        prod_hist=[
            {"idpozo": 7, "sigla": " Abc-1 ", "anio": 2024, "mes": 1, "prod_pet": 10.0},
            {"idpozo": None, "sigla": "ABC-1", "anio": 2024, "mes": 2, "prod_pet": 20.0},
            {"idpozo": 7, "sigla": "abc-1", "anio": 2020, "mes": 1, "prod_pet": 1.0, "cuenca": "AUSTRAL"},
            {"idpozo": 8, "sigla": "two", "anio": 2024, "mes": 1, "prod_pet": 30.0},
            {"idpozo": 9, "sigla": "TWO", "anio": 2024, "mes": 1, "prod_pet": 40.0},
            {"idpozo": None, "sigla": None, "anio": 2024, "mes": 1, "prod_pet": 50.0},
        ],
        prod_sigla=[
            {"sigla": "abc-1", "anio_mes": "2024-01", "pet_m3": "11"},
            {"sigla": "abc-1 ", "anio_mes": "2024-03", "pet_m3": "12"},
            {"sigla": " Two", "anio_mes": "2024-01", "pet_m3": "13"},
            {"sigla": "new", "anio_mes": "2024-01", "pet_m3": "14"},
            {"sigla": "  ", "anio_mes": "2024-01", "pet_m3": "15"},
        ],
    )


def test_wells_known_by_name_get_their_id(named_wells):
    fact = keyed(plan_fact(identity.resolve_wells(named_wells), rules_from_defaults()).fact)
    assert {key: r.petroleo_m3 for key, r in fact.items()} == {
        ("7", "2024-01-01"): 10.0, ("7", "2024-02-01"): 20.0, ("7", "2024-03-01"): 12.0, ("8", "2024-01-01"): 30.0,
        ("9", "2024-01-01"): 40.0, ("TWO", "2024-01-01"): 13.0, ("NEW", "2024-01-01"): 14.0, (None, "2024-01-01"): 50.0,
    }
    assert {tuple(r) for r in identity.unresolved_names(named_wells).collect()} == {("TWO", "varios ids", 1), ("NEW", "sin id", 1)}


def test_case_and_blanks_of_names_change_nothing(named_wells):
    before = plan_fact(identity.resolve_wells(named_wells), rules_from_defaults()).fact.select("pozo_id", "fecha", "boe").collect()
    for name in ("prod_hist", "prod_sigla"):
        shouted = F.concat(F.lit("\t"), F.upper("sigla"), F.lit(" "))
        named_wells.production[name] = named_wells.production[name].withColumn("sigla", shouted)
    after = plan_fact(identity.resolve_wells(named_wells), rules_from_defaults()).fact.select("pozo_id", "fecha", "boe").collect()
    assert sorted(map(str, before)) == sorted(map(str, after))


# --- sources without a column ------------------------------------------------

ID_AND_PERIOD = {
    "prod_hist": ("idpozo", "anio"), "prod_annual": ("id_pozo", "periodo"), "prod_sigla": ("sigla", "anio_mes"), "prod_free": ("pozoid", "fecha"),
}


def test_sources_without_ids_or_periods_leave_the_others_whole(spark, sf0001):
    sources = read_sources(spark, sf0001)
    columns = ["pozo_id", "fecha", "archivo", "boe"]
    whole = plan_fact(sources).fact.where("pozo_id is not null and fecha is not null").select(*columns, "prioridad").collect()
    tables = {r.archivo: r.tabla for r in sources.source_files.collect()}
    for name, absent in ID_AND_PERIOD.items():
        for column in absent:
            given = dict(sources.production)
            sources.production[name] = given[name].drop(column)
            plan = plan_fact(sources)
            assert column in plan.problems[name]
            found = {tuple(r) for r in plan.fact.select(*columns).collect()}
            assert {tuple(r)[:4] for r in whole if tables[r.archivo] != name} <= found
            sources.production = given


# --- publications ------------------------------------------------------------


# --- completions -------------------------------------------------------------


def months_after(start: int, count: int) -> list[tuple[int, int]]:
    return [((start + k) // 12, (start + k) % 12 + 1) for k in range(count)]


def aged_rows(spark, starts: dict[int, int], count: int = 14):
    rows = [
        {"idpozo": well, "anio": year, "mes": month, "prod_pet": float(well % 7 + k), "prod_gas": 0.0}
        for well, start in starts.items() for k, (year, month) in enumerate(months_after(start, count))
    ]
    return wells.well_cohort_age(plan_fact(made_sources(spark, prod_hist=rows), rules_from_defaults()).fact)


def register(spark, rows):
    return spark.createDataFrame(rows, "idpozo long, x_m double, y_m double, rama_horizontal_m double, terminado timestamp")


def test_parents_equal_all_pairs(spark):
    rng, first, later = random.Random(5), dt.datetime(2010, 1, 1), dt.datetime(2020, 1, 1)
    starts = {well: 2010 * 12 + rng.randrange(60) for well in range(1, 80)}
    places = {well: (rng.uniform(-1500, 1500), rng.uniform(-1500, 1500)) for well in starts}
    places[1], places[2], starts[1], starts[2] = (0.0, 500.0), (300.0, 900.0), 2010 * 12, 2011 * 12  # exactly at the limits
    places[3] = places[4] = places[5]
    rows = [(well, *place, 1.0, first) for well, place in places.items()]
    rows += [*rows[:20], *((well, 9.0, 9.0, 1.0, later) for well in (1, 2)), (6, None, 5.0, 1.0, dt.datetime(2000, 1, 1)), (90, 0.0, 0.0, 1.0, first)]
    found = {r.pozo_id: r for r in completions.parent_child_wells(aged_rows(spark, starts), register(spark, rows)).collect()}
    assert found.keys() == set(map(str, starts))
    for well, start in starts.items():
        near = [math.dist(places[well], places[p]) for p in starts if start - starts[p] >= 12 and math.dist(places[well], places[p]) <= 500]
        assert found[str(well)].padres == len(near)
        assert found[str(well)].distancia_m == (pytest.approx(min(near)) if near else None)
        assert found[str(well)].petroleo_12m == pytest.approx(12 * (well % 7) + 66)
    assert found["2"].padres >= 1


def test_curves_per_metre_use_the_first_length(spark):
    aged = aged_rows(spark, {well: 2015 * 12 for well in (1, 2, 3, 4, 5, 6)}, 2)
    first, later = dt.datetime(2015, 1, 1), dt.datetime(2019, 1, 1)
    lengths = {1: 1000.0, 2: 2000.0, 3: 1000.0, 4: 2000.0, 5: 500.0}
    rows = [(well, 1.0, 1.0, length, first) for well, length in lengths.items()] * 2
    rows += [(5, 1.0, 1.0, 9000.0, later), (1, 1.0, 1.0, 0.0, dt.datetime(2010, 1, 1)), (6, 1.0, 1.0, None, first)]
    found = {r.mes_vida: r for r in completions.type_curves_per_lateral_metre(aged, register(spark, rows)).collect()}
    assert (found[0].cohorte, found[0].pozos, found[0].rama_prom_m) == (2015, 5, 1300.0)
    for age in (0, 1):
        assert found[age].petroleo_por_m == pytest.approx(sum((well + age) / length for well, length in lengths.items()) / 5)
    assert completions.type_curves_per_lateral_metre(aged, register(spark, rows[:4])).count() == 0


# --- forecasts ---------------------------------------------------------------


def test_backtest_beats_repetition_and_sees_no_later_row(spark, sf001):
    origin = "2025-07-01"
    fact = plan_fact(read_sources(spark, sf001)).fact.select("pozo_id", "fecha", "petroleo_m3", "gas_mm3", "boe").cache()
    tested = forecast.forecast_backtest(fact, origin).cache()
    error = forecast.forecast_error(tested).first()
    assert error.pozos >= 100 and error.error_m3 < error.error_simple_m3
    assert tested.where("petroleo_pred is null or isnan(petroleo_pred) or petroleo_pred < 0").count() == 0
    changed = fact.where(f"fecha < '{origin}' or fecha is null or pozo_id > '1003'").withColumn(
        "petroleo_m3", F.when(F.col("fecha") >= origin, 9e9).otherwise(F.col("petroleo_m3"))
    )
    columns = ["pozo_id", "fecha", F.round("petroleo_pred", 6)]
    again = forecast.forecast_backtest(changed, origin).select(*columns).collect()
    assert sorted(map(str, again)) == sorted(map(str, tested.select(*columns).collect()))


# --- written tables ----------------------------------------------------------


def test_a_written_year_is_read_alone(spark, tmp_path):
    rows = [(k, year, text) for k, (year, text) in enumerate(itertools.product((2020, 2021, None), ("", None, "x" * 20_000)))]
    fact = spark.createDataFrame(rows, "n int, anio int, observaciones string")
    write_by_year(spark.createDataFrame([(99, 1999, "old")], fact.schema), str(tmp_path))
    table = write_by_year(fact, str(tmp_path))
    assert sorted(map(tuple, table.collect())) == rows and table.schema == fact.schema
    of_2020 = table.where("anio = 2020")
    assert sorted(map(tuple, of_2020.collect())) == rows[:3]
    plan = of_2020._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(anio" in plan
    assert not any("anio=1999" in file for file in table.inputFiles())


def test_status_counts_the_rows_in_the_files(spark, sf0001, tmp_path):
    status, folder = run_outputs(spark, plan_fact(read_sources(spark, sf0001)), str(tmp_path), dt.date(2026, 7, 1))
    counted = {r.tabla: r.filas for r in status.collect()}
    for name, rows in counted.items():
        written = spark.read.parquet(f"{folder}/{name}") if name == "fact_table" else spark.read.option("header", True).csv(f"{folder}/{name}")
        assert written.count() == rows > 0, name
    assert spark.read.json(f"{folder}/manifest").first().tablas.asDict() == counted


def test_sources_are_reported_with_their_rows(spark, named_wells, tmp_path):
    publish_fact(plan_fact(named_wells, rules_from_defaults()), str(tmp_path))
    lines = spark.read.option("header", True).csv(f"{tmp_path}/sources").collect()
    assert [tuple(r)[1:4] for r in sorted(lines) if r[1]] == [("6", "5", "0"), ("5", "5", "1")]


# --- completeness and fields -------------------------------------------------


def test_new_wells_replace_the_decline_of_old_ones(spark):
    rows = [{"idpozo": 1, "anio": 2023, "mes": 1, "prod_pet": 100.0}, {"idpozo": 1, "anio": 2024, "mes": 1, "prod_pet": 60.0},
            {"idpozo": 2, "anio": 2023, "mes": 2, "prod_pet": 5.0}, {"idpozo": 2, "anio": 2024, "mes": 1, "prod_pet": 50.0}]
    fact = plan_fact(made_sources(spark, prod_hist=[{"prod_gas": 0.0, **row} for row in rows]), rules_from_defaults()).fact
    found = {str(r.fecha): r for r in wells.production_treadmill(wells.well_cohort_age(fact)).collect()}
    last = found["2024-01-01"]
    # The second well is eleven months old, so it is still new.
    assert last.boe_base / last.boe_nuevo == pytest.approx(60 / 50, rel=1e-3) and last.boe == last.boe_base + last.boe_nuevo
    # Every row's BOE is a whole number: 377 of the 629 a year before.
    assert last.declinacion_base_pct == pytest.approx((1 - 377 / 629) * 100) and last.boe_anterior == found["2023-01-01"].boe
    assert found["2023-02-01"].boe_anterior is None and found["2023-02-01"].declinacion_base_pct is None


def test_wells_take_their_field_from_other_rows(spark):
    columns = "pozo_id string, yacimiento string, prioridad int, fila long, empresa_grupo string, anio int, petroleo_m3 double, gas_mm3 double, boe double"
    rows = [
        ("1", None, 0, 1, "A", 2024, 1.0, 0.0, 1.0), ("1", "NAN", 1, 1, "A", 2024, 2.0, 0.0, 2.0), ("1", "LATE", 2, 9, "A", 2024, 4.0, 0.0, 4.0),
        ("2", None, 0, 2, "A", 2024, 8.0, 0.0, 8.0), (None, "NONE", 0, 3, "A", 2024, 16.0, 0.0, 16.0), (None, "OWN", 0, 4, "A", 2024, 32.0, 0.0, 32.0),
    ]
    fact = spark.createDataFrame(rows, columns)
    removed = spark.createDataFrame([("1", "EARLY", 2, 5, "A", 2024, 0.0, 0.0, 0.0)], columns)
    completed = fields.with_fields(fact, fact.union(removed))
    assert dict(completed.groupBy(fields.ORIGIN).count().collect()) == {"dado": 2, "completado": 2, "desconocido": 2}
    found = {r.yacimiento: (r.boe, r.pozos) for r in fields.field_production_completed(completed).collect()}
    assert found == {"EARLY": (3.0, 1), "LATE": (4.0, 1), "OWN": (32.0, 0), None: (24.0, 1)}
