"""Declarative cleaning rules that callers can configure without modifying the operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Vocabulary:
    """Case-insensitive mapping from accepted spellings to canonical labels, with a fallback."""

    spellings: Mapping[str, str]
    fallback: str


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for cleaning raw cases.

    Attributes:
        vocabularies: vocabulary for each normalized column, keyed by clean column name.
        units_per_year: units per year for each age unit code. Other codes are treated as years.
        required: clean columns that must have a value; rows missing any of them are dropped.
        trim_labels: whether to trim leading and trailing spaces before matching a label.
        date_layouts: fallback date formats such as ``d/M/yyyy``, tried in order on the first
            token of a date string that does not match the standard format.
    """

    vocabularies: Mapping[str, Vocabulary]
    units_per_year: Mapping[int, int]
    required: tuple[str, ...]
    trim_labels: bool = False
    date_layouts: tuple[str, ...] = ()

    def with_spellings(
        self, column: str, spellings: Mapping[str, str]
    ) -> CleaningRules:
        """Return a copy of these rules with ``spellings`` added to the vocabulary of ``column``."""
        vocabulary = self.vocabularies[column]
        extended = replace(vocabulary, spellings={**vocabulary.spellings, **spellings})
        return replace(self, vocabularies={**self.vocabularies, column: extended})


# Canonical labels, age unit codes (2 = months, 3 = days) and required columns of the case list.
DEFAULT_RULES = CleaningRules(
    vocabularies={
        "sexo": Vocabulary(
            {"F": "F", "FEMENINO": "F", "M": "M", "MASCULINO": "M"},
            fallback="Desconocido",
        ),
        "estado": Vocabulary(
            {
                "LEVE": "Leve",
                "GRAVE": "Grave",
                "MODERADO": "Moderado",
                "FALLECIDO": "Fallecido",
            },
            fallback="N/A",
        ),
        "recuperado": Vocabulary(
            {"ACTIVO": "Activo", "FALLECIDO": "Fallecido", "RECUPERADO": "Recuperado"},
            fallback="N/A",
        ),
        "tipo_contagio": Vocabulary(
            {
                "RELACIONADO": "Relacionado",
                "IMPORTADO": "Importado",
                "EN ESTUDIO": "En Estudio",
            },
            fallback="Desconocido",
        ),
        "ubicacion": Vocabulary(
            {
                "CASA": "Casa",
                "HOSPITAL": "Hospital",
                "HOSPITAL UCI": "UCI",
                "FALLECIDO": "Fallecido",
            },
            fallback="N/A",
        ),
    },
    units_per_year={2: 12, 3: 365},
    required=("fecha_reporte", "departamento", "municipio", "edad_anios", "sexo"),
)

# Accepts values the default rules do not: space-padded labels, community transmission, ICU labels
# without the "Hospital" prefix, and date-only or day-first date formats.
LENIENT_RULES = (
    replace(DEFAULT_RULES, trim_labels=True, date_layouts=("yyyy-MM-dd", "d/M/yyyy"))
    .with_spellings("tipo_contagio", {"COMUNITARIA": "Comunitaria"})
    .with_spellings("ubicacion", {"UCI": "UCI"})
)
