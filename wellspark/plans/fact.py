"""The consolidated well-month fact table and the counts reported while building it."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.config import Factors, HAS_FIELD, PlayRules
from wellspark.functions.holdings import Rule, rules_from_defaults, rules_from_table
from wellspark.operators.canonical import canonical_rows_full, has_field_column
from wellspark.operators.consolidate import dedup_well_month, enrich, filter_play, play_predicate
from wellspark.sources.tables import Sources

FACT_COLUMNS: tuple[str, ...] = (
    "pozo_id", "fecha", "archivo", "empresa", "empresa_grupo", "cuenca", "yacimiento",
    "formacion", "tipo_recurso", "provincia", "petroleo_m3", "gas_mm3", "agua_m3",
    "anio", "mes", "anio_mes", "boe", "gas_m3", "water_cut_pct", "gor",
    "sigla", "tef", "areayacimiento", "observaciones",
)
# Compact fact columns used by incremental and streaming maintenance.
FACT_CORE_COLUMNS: tuple[str, ...] = (
    "pozo_id", "fecha", "archivo", "empresa_grupo", "petroleo_m3", "gas_mm3", "agua_m3", "boe",
)


# Published columns of a fact table made of CSV files, which have pass-through columns of their own.
CSV_FACT_COLUMNS: tuple[str, ...] = FACT_COLUMNS[: FACT_COLUMNS.index("sigla")]


@dataclass
class FactPlan:
    """Lazy plans of every consolidation stage, sharing one canonical scan."""

    canonical: DataFrame
    kept: DataFrame
    deduped: DataFrame
    fact: DataFrame
    rules: list[Rule] = field(default_factory=list)
    #: Columns of the published fact table.
    published: tuple[str | Column, ...] = FACT_COLUMNS
    #: Sources left out or incomplete, and what is wrong with them.
    problems: dict[str, str] = field(default_factory=dict)


def resolve_rules(sources: Sources) -> list[Rule]:
    """Holding rules of the rule table if given, else the built-in defaults."""
    if sources.holding_rules is not None:
        return rules_from_table(sources.holding_rules)
    return rules_from_defaults()


def plan_from_canonical(
    canonical: DataFrame,
    rules: list[Rule],
    has_field: bool,
    play: PlayRules = PlayRules(),
    factors: Factors = Factors(),
    published: tuple[str | Column, ...] = FACT_COLUMNS,
    problems: dict[str, str] | None = None,
) -> FactPlan:
    """Canonical rows -> play filter -> dedup -> enrich, as one lazy plan.

    The internal fact keeps prioridad, fila and cargado for row-order
    dependent outputs; `published` names what the written table shows.
    """
    kept = filter_play(canonical, play)
    deduped = dedup_well_month(kept)
    fact = enrich(deduped, rules, factors).withColumn(HAS_FIELD, F.lit(has_field))
    return FactPlan(canonical, kept, deduped, fact, rules, published, problems or {})


def plan_fact(
    sources: Sources,
    rules: list[Rule] | None = None,
    play: PlayRules = PlayRules(),
    factors: Factors = Factors(),
) -> FactPlan:
    """The consolidation of the production tables."""
    absent = {name: f"without {', '.join(columns)}" for name, columns in sources.absent().items()}
    return plan_from_canonical(
        canonical_rows_full(sources),
        resolve_rules(sources) if rules is None else rules,
        has_field_column(sources),
        play,
        factors,
        problems={**absent, **sources.skipped},
    )


def fact_table(fact: DataFrame) -> DataFrame:
    """The published fact table columns, in order."""
    return fact.select(*FACT_COLUMNS)


def stage_counts(plan: FactPlan, fact: DataFrame | None = None, play: PlayRules = PlayRules()) -> DataFrame:
    """Rows read, kept by the play filter and removed as duplicates, per source file.

    `fact` is the fact table if it has been written already, which saves building it again.
    """
    read = plan.canonical.groupBy("archivo").agg(
        F.count(F.lit(1)).alias("leidas"), F.count_if(play_predicate(play)).alias("filtradas")
    )
    final = (plan.deduped if fact is None else fact).groupBy("archivo").agg(F.count(F.lit(1)).alias("finales"))
    return read.join(final, "archivo", "left").select(
        "archivo", "leidas", "filtradas", (F.col("filtradas") - F.coalesce("finales", F.lit(0))).alias("duplicadas")
    )
