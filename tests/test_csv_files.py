"""Delivered CSV files become the fact table, whatever their layout, quoting and line ends."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import duck
from wellspark.functions.holdings import rules_from_defaults, rules_from_table
from wellspark.plans.delivery import plan_delivery
from wellspark.plans.fact import FACT_CORE_COLUMNS
from wellspark.plans.run import publish_fact, run_outputs
from wellspark.sources import csv_files, csv_text
from wellspark.sources.tables import read_table


def write(folder, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_files_match_the_same_text_held_as_lines(spark, sf001, tmp_path):
    for archivo, group in duck(sf001).sql("SELECT * FROM csv_lines").df().groupby("archivo"):
        write(tmp_path, archivo, "\n".join(group.sort_values("linea").texto) + "\n")
    rules = rules_from_table(read_table(spark, sf001, "holding_rules"))
    columns = [*FACT_CORE_COLUMNS, "otros"]
    got = plan_delivery(spark, str(tmp_path), rules).fact.select(*columns).collect()
    want = csv_text.csv_to_fact(read_table(spark, sf001, "csv_lines"), rules).select(*columns).collect()
    assert len(want) > 0 and sorted(got, key=repr) == sorted(want, key=repr)


@pytest.fixture
def delivery(tmp_path):
    """Made-up wells in files of several layouts, with the oddities of delivered files."""
    write(tmp_path, "a 1.csv", (
        "﻿\"ID_POZO\";\"Operadora\";\"Periodo\";\"produccion_petroleo\";\"produccion_gas\";\"Área; Permiso\";sigla\r\n"
        "0012;YPF S.A.;202401;10.5;2;\"Lote \"\"4\"\"; sur\r\nfondo\";w12\r\n"
        "\r\n"
        "13.0;\"\";202401;\"1,5\";abc;NA;\r\n"
        "14;NULL;202402\r\n"
    ))
    write(tmp_path, "b.csv", (
        "idpozo,empresa,anio,mes,petroleo,gas,agua,cuenca,observaciones,mes\n"
        "12,Otra firma,2024,1,99,9,9,NEUQUINA,later file,7\n"
        "15,  ,2024,13,-3,1,4,neuquina , padded ,8,surplus,fields\n"
        "16,Vista,2024,2,3,1,4,AUSTRAL,elsewhere,8\n"
    ))
    write(tmp_path, "only_header.csv", "pozoid,empresa,fecha,petroleo\n")
    write(tmp_path, "nothing.csv", "")
    return str(tmp_path)


def test_every_layout_is_read(spark, delivery):
    found = {r.pozo_id: r for r in plan_delivery(spark, delivery, rules_from_defaults()).fact.collect()}
    assert found.keys() == {"12", "13", "14", "15"}
    january = dt.date(2024, 1, 1)
    twelve = found["12"]
    assert (twelve.archivo, twelve.fecha, twelve.empresa_grupo, twelve.petroleo_m3, twelve.gas_mm3) == ("a 1.csv", january, "YPF", 10.5, 2.0)
    assert twelve.agua_m3 is None and twelve.otros == {"área; permiso": 'Lote "4"; sur\r\nfondo', "sigla": "w12"}
    assert (found["13"].empresa, found["13"].empresa_grupo, found["13"].petroleo_m3) == ("NAN", "Nan", 0.0)
    assert found["13"].otros == found["14"].otros == {"área; permiso": None, "sigla": None}
    assert (found["14"].empresa, found["14"].petroleo_m3) == ("NAN", 0.0)
    assert (found["15"].empresa_grupo, found["15"].fecha, found["15"].petroleo_m3) == ("Otra", None, -3.0)
    assert found["15"].otros == {"observaciones": " padded "}


def test_the_table_gets_a_column_for_every_other_one(spark, delivery, tmp_path):
    _, table = publish_fact(plan_delivery(spark, delivery, rules_from_defaults()), f"{tmp_path}/out")
    assert {r.pozo_id: (r["área; permiso"], r.observaciones) for r in table.collect()}["15"] == (None, " padded ")
    report = {r.archivo: r for r in spark.read.option("header", True).csv(f"{tmp_path}/out/sources").toDF(
        "archivo", "leidas", "filtradas", "duplicadas", "problema").collect()}
    assert (report["b.csv"].leidas, report["b.csv"].filtradas, report["b.csv"].duplicadas) == ("3", "2", "1")
    assert "empty" in report["nothing.csv"].problema


def test_a_run_over_files_writes_every_table(spark, delivery, tmp_path):
    status, folder = run_outputs(spark, plan_delivery(spark, delivery, rules_from_defaults()), f"{tmp_path}/runs")
    assert all(r.ok for r in status.collect()) and status.count() == 9
    assert spark.read.json(f"{folder}/manifest").first().registros == 4


def test_no_readable_file_is_an_error(spark, tmp_path):
    write(tmp_path, "nothing.csv", "")
    with pytest.raises(RuntimeError, match="nothing.csv"):
        plan_delivery(spark, str(tmp_path), rules_from_defaults())


def test_header_rules():
    assert csv_files.sniff_separator("a;b;c;d") == ";"
    assert csv_files.sniff_separator("a;b;c") == ","
    names = [csv_files.normalize_name(n) for n in ["﻿ID_POZO", " Formación ", "idpozo", "sigla"]]
    assert names == ["id_pozo", "formación", "idpozo", "sigla"]
    assert csv_files.resolve_names(names)["pozo_id"] == "idpozo"
    assert csv_files.resolve_names(names)["formacion"] == "formación"
