"""Constants of the literacy-indicator domain, gathered as one preset.

The operators take every one of these as a parameter; this module only fixes
the values the published indicator uses. Column names and labels stay in
Portuguese because they are the data contract of the published tables.
"""

from __future__ import annotations

from dataclasses import dataclass

# Network tokens as published, mapped to (code, name); trimmed, case-sensitive.
NETWORK_MAP: dict[str, tuple[int, str]] = {
    "0": (0, "nao_identificada"),
    "2": (2, "estadual"),
    "Estadual": (2, "estadual"),
    "3": (3, "municipal"),
    "Municipal": (3, "municipal"),
    "5": (5, "publica"),
    "Pública": (5, "publica"),
    "Publica": (5, "publica"),
}
# Code and name for any token missing from the map, null included.
NETWORK_UNKNOWN: tuple[int, str] = (-1, "desconhecida")

STATE_NETWORK = 2
MUNICIPAL_NETWORK = 3
PUBLIC_NETWORK = 5

# Years that have a column meta_alfabetizacao_<year> in a target trajectory.
TARGET_YEARS: tuple[int, ...] = tuple(range(2024, 2031))
FIRST_TARGET_YEAR = TARGET_YEARS[0]
FINAL_TARGET_YEAR = TARGET_YEARS[-1]

# Mean Portuguese score from which a pupil group counts as literate.
LITERACY_CUTOFF = 743.0

# Lower edges of the performance bands, highest first, and their labels.
BAND_EDGES: tuple[tuple[float, str], ...] = (
    (10.0, "muito_acima"),
    (0.0, "acima"),
    (-10.0, "pouco_abaixo"),
    (-25.0, "abaixo"),
)
BAND_BELOW_ALL = "muito_abaixo"
BAND_NOT_COMPARABLE = "nao_comparavel"

# The two years compared by the temporal evolution.
TREND_YEARS: tuple[int, int] = (2023, 2024)

# Status labels of a result against its target.
STATUS_NO_TARGET_ROW = "municipio_sem_meta"
STATUS_BEFORE_TRAJECTORY = "ano_anterior_a_trajetoria"
STATUS_NO_TARGET_THAT_YEAR = "meta_do_ano_ausente"
STATUS_MET = "atingiu"
STATUS_BELOW = "abaixo"
STATUS_EVALUATED = "avaliado"
COMPARABLE_STATUSES: tuple[str, ...] = (STATUS_MET, STATUS_BELOW)

# Trend labels of the temporal evolution.
TREND_INCOMPLETE = "serie_incompleta"
TREND_UP = "melhorou"
TREND_DOWN = "piorou"
TREND_FLAT = "estavel"

# Bronze write policy: partition by year only from this many rows.
PARTITION_COLUMN = "ano"
PARTITION_MIN_ROWS = 1000

# Valid ranges, totals and tolerances of the quality checks.
RATE_RANGE = (0.0, 100.0)
SCORE_RANGE = (500.0, 1000.0)
STATE_COUNT = 27
MAX_MUNICIPALITIES = 5570
ENVELOPE_TOLERANCE = 0.01
RECONCILIATION_TOLERANCE = 0.06
RECOMPUTATION_TOLERANCE = 0.011

ID_WIDTH = 7
ID_COLUMN = "id_municipio"
STATE_COLUMN = "sigla_uf"
RATE_COLUMN = "taxa_alfabetizacao"
NETWORK_COLUMN = "rede"

LEVEL_COLUMNS: tuple[str, ...] = tuple(f"proporcao_aluno_nivel_{i}" for i in range(9))
TARGET_COLUMNS: tuple[str, ...] = tuple(f"meta_alfabetizacao_{y}" for y in TARGET_YEARS)

INTEGER_COLUMNS: tuple[str, ...] = ("ano", "serie")
MEASURE_COLUMNS: tuple[str, ...] = (
    ("taxa_alfabetizacao", "media_portugues")
    + LEVEL_COLUMNS
    + TARGET_COLUMNS
    + ("percentual_participacao", "nivel_alfabetizacao")
)

# Suffix of the rate column by table role.
RATE_SUFFIX_BY_ROLE = {"resultado": "_observada", "meta": "_referencia"}

AUDIT_FILE = "_arquivo_origem"
AUDIT_TIME = "_ingerido_em"


@dataclass(frozen=True)
class TableSpec:
    """A raw source: its logical name, role and natural key after standardisation."""

    name: str
    role: str
    key: tuple[str, ...]
    entity: str | None = None


RESULT_MUNICIPAL = TableSpec(
    "resultado_municipio", "resultado", ("ano", "id_municipio", "serie", "rede_codigo"), "id_municipio"
)
RESULT_STATE = TableSpec(
    "resultado_uf", "resultado", ("ano", "sigla_uf", "serie", "rede_codigo"), "sigla_uf"
)
TARGET_MUNICIPAL = TableSpec("meta_municipio", "meta", ("ano", "id_municipio", "rede_codigo"), "id_municipio")
TARGET_STATE = TableSpec("meta_uf", "meta", ("ano", "sigla_uf", "rede_codigo"), "sigla_uf")
TARGET_NATIONAL = TableSpec("meta_brasil", "meta", ("ano", "rede_codigo"), None)

SOURCE_SPECS: tuple[TableSpec, ...] = (
    RESULT_MUNICIPAL,
    RESULT_STATE,
    TARGET_MUNICIPAL,
    TARGET_STATE,
    TARGET_NATIONAL,
)
SPEC_BY_NAME = {s.name: s for s in SOURCE_SPECS}

# Integrated tables: results of one network matched to targets of their year.
MUNICIPAL_INTEGRATED = "municipio_integrado"
STATE_INTEGRATED = "uf_integrado"
INTEGRATION_KEY_MUNICIPAL = ("ano", "id_municipio", "rede_codigo")
INTEGRATION_KEY_STATE = ("ano", "sigla_uf", "rede_codigo")

DIMENSION_TABLE = "dim_uf"
EVENT_TOPIC_TABLE = "topico_eventos"

# Gold datasets, whether each is partitioned by year, and its stored order
# as (column, ascending) pairs with nulls always last.
GOLD_MUNICIPAL_INDICATOR = "indicador_municipio"
GOLD_STATE_INDICATOR = "indicador_uf"
GOLD_TARGET_VS_RESULT = "meta_vs_resultado"
GOLD_TEMPORAL_EVOLUTION = "evolucao_temporal"
GOLD_PARTITIONED = {
    GOLD_MUNICIPAL_INDICATOR: True,
    GOLD_STATE_INDICATOR: False,
    GOLD_TARGET_VS_RESULT: True,
    GOLD_TEMPORAL_EVOLUTION: False,
}
GOLD_ORDER = {
    GOLD_MUNICIPAL_INDICATOR: (("ano", True), ("sigla_uf", True), ("id_municipio", True), ("rede_codigo", True)),
    GOLD_STATE_INDICATOR: (("ano", True), ("posicao_nacional", True)),
    GOLD_TARGET_VS_RESULT: (("ano", True), ("diferenca_para_meta", True), ("id_municipio", True)),
    GOLD_TEMPORAL_EVOLUTION: (("variacao_pontos", False), ("id_municipio", True)),
}

# The 27 federative units: (IBGE code, abbreviation, name, region), by code.
STATES: tuple[tuple[str, str, str, str], ...] = (
    ("11", "RO", "Rondônia", "Norte"),
    ("12", "AC", "Acre", "Norte"),
    ("13", "AM", "Amazonas", "Norte"),
    ("14", "RR", "Roraima", "Norte"),
    ("15", "PA", "Pará", "Norte"),
    ("16", "AP", "Amapá", "Norte"),
    ("17", "TO", "Tocantins", "Norte"),
    ("21", "MA", "Maranhão", "Nordeste"),
    ("22", "PI", "Piauí", "Nordeste"),
    ("23", "CE", "Ceará", "Nordeste"),
    ("24", "RN", "Rio Grande do Norte", "Nordeste"),
    ("25", "PB", "Paraíba", "Nordeste"),
    ("26", "PE", "Pernambuco", "Nordeste"),
    ("27", "AL", "Alagoas", "Nordeste"),
    ("28", "SE", "Sergipe", "Nordeste"),
    ("29", "BA", "Bahia", "Nordeste"),
    ("31", "MG", "Minas Gerais", "Sudeste"),
    ("32", "ES", "Espírito Santo", "Sudeste"),
    ("33", "RJ", "Rio de Janeiro", "Sudeste"),
    ("35", "SP", "São Paulo", "Sudeste"),
    ("41", "PR", "Paraná", "Sul"),
    ("42", "SC", "Santa Catarina", "Sul"),
    ("43", "RS", "Rio Grande do Sul", "Sul"),
    ("50", "MS", "Mato Grosso do Sul", "Centro-Oeste"),
    ("51", "MT", "Mato Grosso", "Centro-Oeste"),
    ("52", "GO", "Goiás", "Centro-Oeste"),
    ("53", "DF", "Distrito Federal", "Centro-Oeste"),
)
