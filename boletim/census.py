"""Census table schemas, column names and code lists."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_YEAR = "nu_ano_censo"
SOURCE_SCHOOL = "co_entidade"
SOURCE_SCHOOL_YEAR = [SOURCE_YEAR, SOURCE_SCHOOL]

YEAR = "ano_censo"
SCHOOL = "id_escola"
STATE = "sigla_uf"
SCHOOL_YEAR = [YEAR, SCHOOL]

# Latest census year, the default for single-year jobs.
CURRENT_YEAR = 2025

# Each facility X maps from the staging column in_X to the model column possui_X.
FACILITIES = (
    "internet",
    "biblioteca",
    "laboratorio_informatica",
    "laboratorio_ciencias",
    "agua_potavel",
    "energia_rede_publica",
)
FLAGS = tuple(f"in_{facility}" for facility in FACILITIES)

# Columns of the four staging tables. All are strings.
STAGING_LAYOUTS = {
    "escola": (
        *SOURCE_SCHOOL_YEAR,
        "no_entidade",
        "sg_uf",
        "co_municipio",
        "no_municipio",
        "tp_dependencia",
        "tp_localizacao",
        *FLAGS,
        "in_acessibilidade",
        "in_esgoto",
        "in_quadra",
        "in_alojamento",
        "qt_salas",
        "qt_computadores",
        "co_escola_sede",
        "co_entidade_anterior",
        "ds_observacao",
    ),
    "turma": (
        *SOURCE_SCHOOL_YEAR,
        "co_unidade",
        "qt_tur_bas",
        "qt_tur_iniciais",
        "qt_tur_finais",
        "qt_tur_medio",
    ),
    "matricula": (
        *SOURCE_SCHOOL_YEAR,
        "co_unidade",
        "tp_serie",
        "qt_mat_bas",
        "qt_mat_fem",
        "qt_mat_masc",
        "qt_mat_integral",
        "qt_mat_transporte",
        "qt_mat_especial",
    ),
    "docente": (
        *SOURCE_SCHOOL_YEAR,
        "co_unidade",
        "qt_doc_bas",
        "qt_doc_superior",
        "qt_doc_efetivo",
    ),
}

# Sentinel value that census forms use for a quantity that was not counted.
NOT_COUNTED_SENTINEL = 88888

# The measure column holding each fact table's total.
FACT_MEASURES = {
    "turma": "qt_tur_bas",
    "matricula": "qt_mat_bas",
    "docente": "qt_doc_bas",
}


@dataclass(frozen=True)
class CodeList:
    """A fixed list of codes, modelled as the lookup table `dim_<name>`."""

    name: str
    labels: Mapping[str, str]

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"sk_{self.name}"

    @property
    def code(self) -> str:
        return f"id_{self.name}"

    def label(self, column: str) -> Column:
        """Look up the label for the code in `column`. Unknown codes return null."""
        return F.try_element_at(self._as_map(), F.col(column)).alias(self.name)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the codes and their labels as a DataFrame."""
        return spark.range(0, 1, 1, 1).select(
            F.explode(self._as_map()).alias(self.code, self.name)
        )

    def _as_map(self) -> Column:
        return F.map_from_arrays(
            F.lit(list(self.labels)), F.lit(list(self.labels.values()))
        )


# Code lists for a school's administrative authority and its urban or rural location.
DEPENDENCY = CodeList(
    "dependencia_administrativa",
    {"1": "federal", "2": "estadual", "3": "municipal", "4": "privada"},
)
LOCATION = CodeList("localizacao", {"1": "urbana", "2": "rural"})
CODE_LISTS = (DEPENDENCY, LOCATION)
