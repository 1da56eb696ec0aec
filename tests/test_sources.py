"""Sources that lack columns, rows or readable files, and a fact store that must not lose rows."""

from __future__ import annotations

import os

import pytest

from wellspark.operators.canonical import canonical_rows_full
from wellspark.plans import production as prod
from wellspark.plans.fact import plan_fact
from wellspark.sources.tables import PRODUCTION_SCHEMAS, REFERENCE_SCHEMAS, read_sources


def delivery(spark, folder, target, drop=(), names=(*PRODUCTION_SCHEMAS, *REFERENCE_SCHEMAS)):
    """The tables of a folder written again, without some (table, column) pairs."""
    for name in names:
        source = f"{folder}/{name}.parquet"
        if os.path.exists(source):
            gone = [column for table, column in drop if table == name]
            spark.read.parquet(source).drop(*gone).write.parquet(f"{target}/{name}.parquet")
    return str(target)


@pytest.mark.parametrize("column", ["cuenca", "formacion"])
def test_absent_play_column_loses_no_row(spark, sf0001, tmp_path, column):
    folder = delivery(spark, sf0001, tmp_path, drop=[("prod_annual", column)])
    count = lambda f: plan_fact(read_sources(spark, f)).kept.where("archivo like 'anual%'").count()
    assert count(folder) >= count(sf0001) > 0


def test_unreadable_and_empty_sources_are_skipped_and_reported(spark, sf0001, tmp_path):
    folder = delivery(spark, sf0001, tmp_path, names=("prod_hist", "source_files", "holding_rules"))
    (tmp_path / "prod_free.parquet").write_bytes(b"not a parquet file")
    spark.read.parquet(f"{sf0001}/prod_sigla.parquet").limit(0).write.parquet(f"{folder}/prod_sigla.parquet")
    sources = read_sources(spark, folder)
    assert set(sources.production) == {"prod_hist"}
    assert set(sources.skipped) == {"prod_annual", "prod_sigla", "prod_free"}
    assert canonical_rows_full(sources).count() == spark.read.parquet(f"{sf0001}/prod_hist.parquet").count()


def test_field_tables_are_filled_when_no_source_names_fields(spark, sf0001, tmp_path):
    folder = delivery(spark, sf0001, tmp_path, names=("prod_hist", "source_files", "holding_rules"))
    fact = plan_fact(read_sources(spark, folder)).fact
    lifetime = prod.well_lifetime_totals(fact)
    for table in (prod.field_production(fact), lifetime, prod.top_wells(lifetime, 10), prod.well_efficiency(fact)):
        assert table.count() > 0
        assert table.where("yacimiento is not null").count() == 0
