"""Edge cases of the consolidation rules, on small rows built here."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from wellspark.config import PlayRules
from wellspark.functions import (
    canonical_well_id,
    clean_dimension,
    date_from_year_month,
    holding_of,
    parse_free_period,
    parse_measure_text,
    rules_from_defaults,
)
from wellspark.operators.canonical import CANONICAL_COLUMNS
from wellspark.operators.consolidate import dedup_well_month, enrich, play_predicate
from wellspark.plans import production as prod
from wellspark.plans import quality as dq
from wellspark.plans import wells
from wellspark.sources.csv_text import detect_separator, scan_files, split_quoted
from wellspark.sources.sinks import plain_double

D = dt.date

CANON_SCHEMA = (
    "prioridad int, archivo string, fila long, pozo_id string, fecha date, empresa string, "
    "cuenca string, yacimiento string, formacion string, tipo_recurso string, provincia string, "
    "petroleo_m3 double, gas_mm3 double, agua_m3 double"
)


def canon(spark, rows):
    """Canonical rows from (pozo_id, fecha, empresa, oil, gas, water[, prioridad, fila]) tuples."""
    full = []
    for i, r in enumerate(rows):
        pozo, fecha, empresa, oil, gas, water = r[:6]
        prio, fila = (r[6], r[7]) if len(r) > 6 else (0, i)
        full.append(
            (prio, f"src{prio}", fila, pozo, fecha, empresa, "NEUQUINA", "CAMPO", "VACA MUERTA",
             "NO CONVENCIONAL", "NEUQUEN", oil, gas, water)
        )
    return spark.createDataFrame(full, CANON_SCHEMA)


def fact_of(spark, rows):
    return enrich(dedup_well_month(canon(spark, rows)), rules_from_defaults())


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_period_layouts(spark):
    values = ["202401", "202413", "2024-03-01", "01/03/2024", "31/02/2024", "2024-03-01 00:00:00",
              "2024/03", "2024-3", "mar-2024", "", None, " 202402 ", "209901", "sin dato"]
    got = one_col(spark, values, parse_free_period)
    assert got == [D(2024, 1, 1), None, D(2024, 3, 1), D(2024, 3, 1), None, D(2024, 3, 1),
                   D(2024, 3, 1), D(2024, 3, 1), None, None, None, D(2024, 2, 1), D(2099, 1, 1),
                   None]


def test_year_month(spark):
    df = spark.createDataFrame([(2024, 3), (2024, 13), (2024, 0), (None, 5), (2099, 1)], "y int, m int")
    got = [r[0] for r in df.select(date_from_year_month(F.col("y"), F.col("m"))).collect()]
    assert got == [D(2024, 3, 1), None, None, None, D(2099, 1, 1)]


def test_measure_text(spark):
    got = one_col(spark, [" 2 ", "1,5", "abc", "NaN", "1d", "", "-3", None, "+4.25", "NA"],
                  parse_measure_text)
    assert got == [2.0, 0.0, 0.0, 0.0, 0.0, 0.0, -3.0, 0.0, 4.25, 0.0]


def test_dimension_cleaning(spark):
    got = one_col(spark, [" loma campana ", None, "\tVaca Muerta ", "Río  Negro"], clean_dimension)
    assert got == ["LOMA CAMPANA", "NAN", "VACA MUERTA", "RÍO  NEGRO"]


def test_well_ids(spark):
    got = one_col(spark, ["0123", "123.0", " 77 ", "", None, "OPR01.Nq-100(h) ", "12.5"],
                  canonical_well_id)
    assert got == ["123", "123", "77", None, None, "OPR01.Nq-100(h) ", "12.5"]


def test_holdings(spark):
    rules = rules_from_defaults()
    got = one_col(spark, ["YSUR AMERICAS", "PETROCHINA", "ACME DRILLING", None, "", "NAN",
                          "G Y P NQN", "ÑIRECO"], lambda c: holding_of(c, rules))
    assert got == ["YPF", "Roch", "Acme", "Nan", "Otra", "Nan", "Gas y Petróleo Nqn", "Ñireco"]


def test_play_filter(spark):
    rows = [
        # cuenca, formacion, tipo_recurso, expected
        ("NEUQUINA", "VACA MUERTA", "NO CONVENCIONAL", True),
        ("NEUQUINA", "NAN", "NO CONVENCIONAL", True),
        ("NEUQUINA", "LAJAS", "NO CONVENCIONAL", False),
        ("NEUQUINA", "NONE", "CONVENCIONAL", False),
        ("GOLFO SAN JORGE", "VACA MUERTA", "NO CONVENCIONAL", False),
        (None, "VACA MUERTA", None, True),      # source without basin or resource type
        (None, "NAN", None, False),             # missing formation, no resource type to test
        ("NEUQUINA", None, "NO CONVENCIONAL", True),   # source without formation
        ("NEUQUINA", None, "CONVENCIONAL", False),
        ("NAN", "VACA MUERTA", "NO CONVENCIONAL", False),
    ]
    df = spark.createDataFrame(rows, "cuenca string, formacion string, tipo_recurso string, want boolean")
    got = df.select(play_predicate(PlayRules()).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_derived_measures(spark):
    f = fact_of(spark, [("1", D(2024, 1, 1), "X", 100.0, 2.0, 50.0),
                        ("2", D(2024, 1, 1), "X", 0.0, 0.75, 0.0),
                        ("3", D(2024, 1, 1), "X", 0.0, 0.0, 5.0),
                        ("4", None, "X", 1.0, 0.0, None)])
    rows = {r.pozo_id: r for r in f.collect()}
    assert rows["1"].boe == 12401.0 and rows["1"].gas_m3 == 2000.0
    assert rows["1"].water_cut_pct == 33.33 and rows["1"].gor == 20.0
    assert rows["2"].boe == 4414.0  # 4414.5 rounds half to even
    assert rows["2"].water_cut_pct is None and rows["2"].gor is None
    assert rows["3"].water_cut_pct == 100.0 and rows["3"].gor is None
    assert rows["4"].anio_mes == "NaT" and rows["4"].water_cut_pct is None


def test_stage_bounds(spark):
    df = spark.createDataFrame([(29.94,), (29.96,), (60.0,), (None,)], "w double")
    got = [r[0] for r in df.select(prod.stage_of(F.round(F.col("w"), 1))).collect()]
    assert got == ["Temprano (<30%)", "Intermedio (30-60%)", "Maduro (>60%)", "Sin datos"]


def test_dedup_priority_and_null_keys(spark):
    rows = [("1", D(2024, 1, 1), "B", 5.0, 0.0, 0.0, 1, 1),
            ("1", D(2024, 1, 1), "A", 9.0, 0.0, 0.0, 0, 7),
            (None, D(2024, 2, 1), "A", 1.0, 0.0, 0.0, 0, 1),
            (None, D(2024, 2, 1), "A", 2.0, 0.0, 0.0, 0, 2),
            ("2", None, "A", 3.0, 0.0, 0.0, 0, 3),
            ("2", None, "A", 4.0, 0.0, 0.0, 0, 4)]
    out = dedup_well_month(canon(spark, rows)).collect()
    got = sorted((r.pozo_id or "", str(r.fecha), r.petroleo_m3) for r in out)
    assert got == [("", "2024-02-01", 1.0), ("1", "2024-01-01", 9.0), ("2", "None", 3.0)]


def test_dedup_is_idempotent_and_partition_independent(spark, sf0001):
    from wellspark.jobs import _plan

    kept = _plan(spark, sf0001).kept
    once = dedup_well_month(kept)
    twice = dedup_well_month(once)
    spread = dedup_well_month(kept.repartition(13))
    key = ["prioridad", "fila", "archivo"]
    a = sorted(tuple(r) for r in once.select(*key).collect())
    assert a == sorted(tuple(r) for r in twice.select(*key).collect())
    assert a == sorted(tuple(r) for r in spread.select(*key).collect())


def test_first_seen_credits_first_row_read(spark):
    rows = [("7", D(2024, 3, 1), "QUINTANA", 1.0, 0.0, 0.0, 0, 1),   # read first
            ("7", D(2024, 1, 1), "APACHE", 1.0, 0.0, 0.0, 0, 2)]
    first = wells.well_first_seen(fact_of(spark, rows)).collect()[0]
    assert first.anio_mes_inicio == "2024-01" and first.empresa_grupo == "Quintana"


def test_cohort_age_counts_skipped_months(spark):
    rows = [("9", D(2019, 11, 1), "X", 0.0, 0.0, 0.0), ("9", D(2020, 2, 1), "X", 5.0, 0.0, 0.0)]
    aged = wells.well_cohort_age(fact_of(spark, rows)).orderBy("fecha").collect()
    assert [(r.cohorte, r.mes_vida) for r in aged] == [(2019, 0), (2019, 3)]


def test_cohort_cell_limits(spark):
    rows = []
    for w in range(5):  # five wells at ages 0, 120 and 121; a sixth only at age 0 of cohort 2011
        rows += [(f"w{w}", D(2000, 1, 1), "X", 10.0, 0.0, 0.0),
                 (f"w{w}", D(2010, 1, 1), "X", 10.0, 0.0, 0.0),
                 (f"w{w}", D(2010, 2, 1), "X", 10.0, 0.0, 0.0)]
    for w in range(4):
        rows.append((f"v{w}", D(2011, 1, 1), "X", 1.0, 0.0, 0.0))
    curves = wells.cohort_decline_curves(wells.well_cohort_age(fact_of(spark, rows))).collect()
    assert sorted((r.cohorte, r.mes_vida, r.pozos_en_muestra) for r in curves) == [
        (2000, 0, 5), (2000, 120, 5)]


def test_partial_year_flag(spark):
    rows = [("1", D(2020, m, 1), "X", 1.0, 0.0, 0.0) for m in range(1, 10)]
    rows += [("1", D(2021, m, 1), "X", 1.0, 0.0, 0.0) for m in range(1, 11)]
    got = {r.anio: r.anio_parcial for r in prod.partial_years(fact_of(spark, rows)).collect()}
    assert got == {2020: True, 2021: False}


def test_negative_cells_and_jumps(spark):
    f = fact_of(spark, [("1", D(2024, 1, 1), "X", -1.0, -1.0, -1.0)])
    assert dq.row_rule_counts(f).collect()[0].produccion_negativa == 3
    boe_gas = [0.0, 0.0, 100.0, 150.0, 60.0]
    rows = [("1", D(2024, m + 1, 1), "X", 0.0, b / 5886.0, 0.0) for m, b in enumerate(boe_gas)]
    assert dq.monthly_jumps(dq.monthly_change(fact_of(spark, rows))).collect()[0].saltos == 2


@pytest.mark.parametrize(
    "line, sep, fields",
    [
        ('"a,b",c', ",", ["a,b", "c"]),
        ('"say ""hi""",x', ",", ['say "hi"', "x"]),
        ("1;2,5;;x", ";", ["1", "2,5", "", "x"]),
        ("", ",", [""]),
        (" a , b ", ",", [" a ", " b "]),
        ('a"b,c"d,"e"', ",", ['a"b', 'c"d', "e"]),
        ('"' + '""' * 20_000 + '",' + "x," * 20_000, ",", ['"' * 20_000, *["x"] * 20_000, ""]),
    ],
)
def test_quoted_split(spark, line, sep, fields):
    got = spark.createDataFrame([(line,)], "t string").select(split_quoted(F.col("t"), sep)).collect()
    assert list(got[0][0]) == fields


def test_quoted_first_header_after_a_byte_order_mark(spark):
    lines = spark.createDataFrame([("f", 1, '\ufeff"ID_POZO",Empresa'), ("f", 2, "1,x")], "archivo string, linea long, texto string")
    found = scan_files(lines).first()
    assert (found.columnas, found.filas) == (["id_pozo", "empresa"], 1)


def test_doubles_in_plain_digits(spark):
    values = [1078955.0, 12345678.5, 1e7, -2.5e20, 1.25e-7, -3e-15, 0.5, None]
    want = ["1078955.0", "12345678.5", "10000000.0", "-250000000000000000000.0", "0.000000125", "-0.000000000000003", "0.5", None]
    got = spark.createDataFrame([(v,) for v in values], "v double").select(plain_double(F.col("v"))).collect()
    assert [r[0] for r in got] == want


def test_separator_detection(spark):
    got = one_col(spark, ["a;b;c;d", "a;b;c", "a,b,c,d", '"x;y;z;w",b'], detect_separator)
    assert got == [";", ",", ",", ","]


def test_hot_key_keeps_one_row_and_whole_sums(spark):
    # One well-month carries a third of all rows (copies loaded again and again).
    hot = [("1", D(2024, 1, 1), "X", 7.0, 0.0, 0.0, 1, 10_000 + i) for i in range(3000)]
    hot.append(("1", D(2024, 1, 1), "X", 3.0, 0.0, 0.0, 0, 5))  # the first row read wins
    rest = [(str(w), D(2024, 1 + w % 12, 1), "X", 1.0, 0.0, 0.0, 0, w) for w in range(2, 6002)]
    df = canon(spark, hot + rest).repartition(8)
    out = dedup_well_month(df)
    assert out.count() == 1 + 6000
    assert out.where("pozo_id = '1'").first().petroleo_m3 == 3.0
    monthly = prod.monthly_production(enrich(out, rules_from_defaults()))
    assert monthly.agg(F.sum("petroleo_m3")).first()[0] == 3.0 + 6000.0


def test_rows_are_sorted_by_one_number_to_find_the_first_of_a_month(spark):
    """Texts are compared only where well and month may be equal."""
    month = dt.date(2024, 1, 1)
    rows = [("7", month, 1, 5), ("7", month, 0, 9), ("7", None, 0, 1), (None, month, 0, 4), (None, month, 0, 3), (None, None, 2, 2), (None, None, None, 1)]
    found = dedup_well_month(spark.createDataFrame(rows, "pozo_id string, fecha date, prioridad int, fila long"))
    assert {tuple(r) for r in found.collect()} == {rows[k] for k in (1, 2, 4, 5)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    number = re.search(r"shiftleft\(.*? AS (\w+#\d+)L?", plan).group(1)
    assert all(first == number for first in re.findall(r"Sort \[(\w+#\d+)", plan))
