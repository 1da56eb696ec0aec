"""Default rules of the consolidation.

Every constant here is a default argument of some operator; callers pass their
own lists or values to change the behaviour without editing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Canonical column -> accepted raw header names, in priority order. The
# canonical names are processed in this order when renaming a raw file.
COLUMN_ALIASES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("empresa", ("empresa", "operadora")),
    ("pozo_id", ("idpozo", "id_pozo", "sigla", "pozoid")),
    ("cuenca", ("cuenca",)),
    ("yacimiento", ("yacimiento", "nombre_yacimiento", "yac", "campo")),
    ("formacion", ("formacion", "formación")),
    ("tipo_recurso", ("tiporecurso", "tipo_recurso", "subtipoderecurso", "sub_tipo_recurso")),
    ("periodo", ("periodo", "fecha", "anio_mes", "anomes")),
    ("anio", ("anio", "año", "year")),
    ("mes_num", ("mes", "month")),
    ("petroleo_m3", ("prod_pet", "produccion_petroleo", "petroleo", "pet_m3")),
    ("gas_mm3", ("prod_gas", "produccion_gas", "gas_mm3", "gas")),
    ("agua_m3", ("prod_agua", "produccion_agua", "agua")),
    ("provincia", ("provincia",)),
)

# Spellings of "no value" in cleaned text columns.
MISSING_TEXT: tuple[str, ...] = ("", "NAN", "NONE")

# Cells of a CSV file that mean "no value", quoted or not.
MISSING_CELLS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Accepted free-form period layouts, tried in order; the first that reads wins.
PERIOD_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy", "yyyyMM", "yyyy-M", "yyyy/M",
)

# Maturity stages by mean water cut in percent: (upper bound, label); a mean at
# or above the last bound is mature, a missing mean has no data.
STAGE_BOUNDS: tuple[tuple[float, str], ...] = (
    (30.0, "Temprano (<30%)"),
    (60.0, "Intermedio (30-60%)"),
)
STAGE_MATURE = "Maduro (>60%)"
STAGE_NO_DATA = "Sin datos"

# Holding used when an operator name is blank.
OTHER_HOLDING = "Otra"

# Quality rules: name, severity and description, in report order.
QUALITY_RULES: tuple[tuple[str, str, str], ...] = (
    ("produccion_negativa", "alta", "Celdas de petróleo, gas o agua con volumen negativo"),
    ("fecha_futura", "alta", "Registros con fecha posterior a la fecha de corte"),
    ("fecha_invalida", "media", "Registros cuyo período no pudo leerse como fecha"),
    ("sin_empresa", "media", "Registros sin operadora identificable"),
    ("sin_pozo_id", "alta", "Registros sin identificador de pozo"),
    ("water_cut_invalido", "baja", "Water cut fuera del rango 0-100%"),
    ("salto_mensual_brusco", "media", "Meses cuyo BOE total varía más de 50% respecto del mes anterior"),
)

# Holding rules used when no rule table is given: (holding, patterns), in
# match order. Patterns are upper-case substrings; the last one ends in a space.
DEFAULT_HOLDING_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("YPF", ("YPF", "YSUR")),
    ("Shell", ("SHELL",)),
    ("TotalEnergies", ("TOTAL AUSTRAL", "TOTALENERGIES", "TOTAL E&P", "TOTAL S.A")),
    ("Vista Energy", ("VISTA",)),
    ("Tecpetrol", ("TECPETROL",)),
    ("Equinor", ("EQUINOR", "STATOIL")),
    ("Wintershall", ("WINTERSHALL",)),
    ("Pan American Energy", ("PAN AMERICAN", "PANAMERICAN")),
    ("Pluspetrol", ("PLUSPETROL",)),
    ("Pampa Energía", ("PAMPA",)),
    ("Chevron", ("CHEVRON",)),
    ("ExxonMobil", ("EXXONMOBIL", "EXXON MOBIL", "ESSO")),
    ("Capex", ("CAPEX",)),
    ("Geopark", ("GEOPARK",)),
    ("Phoenix", ("PHOENIX",)),
    ("Kilwer", ("KILWER",)),
    ("Petrolera El Trébol", ("PETROLERA EL TREBOL", "EL TREBOL")),
    ("Petrobras", ("PETROBRAS",)),
    ("O&G Developments", ("O&G DEVELOPMENTS", "O&G DEV")),
    ("Grecoil", ("GRECOIL",)),
    ("Medanito", ("MEDANITO",)),
    ("Americas Petrogas", ("AMERICAS PETROGAS", "AMERICAS")),
    ("APCO", ("APCO",)),
    ("Apache", ("APACHE",)),
    ("Madalena", ("MADALENA",)),
    ("Quintana", ("QUINTANA",)),
    ("Roch", ("ROCH",)),
    ("Continental", ("CONTINENTAL",)),
    ("Hattrick", ("HATTRICK",)),
    ("Argenta", ("ARGENTA",)),
    ("Bentia", ("BENTIA",)),
    ("Gas y Petróleo Nqn", ("GAS Y PETROLEO", "G Y P ")),
)


@dataclass(frozen=True)
class PlayRules:
    """Which rows belong to the target play, by upper-case substrings."""

    basin: str = "NEUQUIN"
    formation: str = "VACA MUERTA"
    resource_type: str = "NO CONVENCIONAL"
    missing_formation: tuple[str, ...] = MISSING_TEXT


@dataclass(frozen=True)
class Factors:
    """Unit factors of the derived measures.

    BOE treats gas_mm3 as millions of cubic metres (5886 barrels each) while
    gas_m3 treats it as thousands (x1000); both are kept as published.
    """

    oil_boe: float = 6.29
    gas_boe: float = 5886.0
    gas_m3: float = 1000.0


@dataclass(frozen=True)
class Limits:
    """Thresholds of the analytical tables."""

    top_n: int = 200
    full_year_months: int = 10
    cohort_min_wells: int = 5
    cohort_max_age: int = 120
    jump_threshold: float = 0.5
    late_days: int = 60
    stage_bounds: tuple[tuple[float, str], ...] = field(default=STAGE_BOUNDS)

# Column of the internal fact table: whether any source names the fields of its wells.
HAS_FIELD = "con_yacimiento"
