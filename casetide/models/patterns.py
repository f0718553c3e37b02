"""Comparison fields and agreement patterns for linking case records."""

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# For non-matching pairs, field agreement is correlated within a group but independent across groups.
FIELD_GROUPS = (
    ("departamento", "municipio"),
    (
        "fecha_notificacion",
        "fecha_inicio_sintomas",
        "fecha_diagnostico",
        "fecha_reporte",
    ),
    ("edad_anios",),
    ("sexo",),
    ("tipo_contagio",),
)
FIELDS = tuple(name for group in FIELD_GROUPS for name in group)


def as_set(names: Iterable[str]) -> int:
    """Encode field names as a bitmask in which bit i represents ``FIELDS[i]``."""
    return sum(1 << FIELDS.index(name) for name in names)


def decode_field_mask(mask: int) -> list[str]:
    """Return the field names in a bitmask."""
    return [name for bit, name in enumerate(FIELDS) if mask >> bit & 1]


def field_subsets(mask: int) -> list[int]:
    """Return every subset of a field bitmask, from the empty set to the full mask."""
    subsets = [0]
    while subsets[-1] != mask:
        subsets.append((subsets[-1] - mask) & mask)
    return subsets


def has_field(mask_col: str, name: str) -> Column:
    """Check whether the bitmask in column ``mask_col`` contains the named field."""
    return F.getbit(mask_col, F.lit(FIELDS.index(name))) == 1


class Pattern(NamedTuple):
    """Bitmasks of a pair's agreeing and differing fields; the rest are missing on either side."""

    agreeing: int
    differing: int

    @property
    def compared(self) -> int:
        """Bitmask of the fields present in both records."""
        return self.agreeing | self.differing

    def among_strangers(self, agreement_counts: Counter[tuple[int, int]]) -> float:
        """Return the probability of this pattern for a non-matching pair (its u-probability).

        Uses inclusion-exclusion within each field group.
        """
        probability = 1.0
        for group in map(as_set, FIELD_GROUPS):
            compared = self.compared & group
            pair_count = sum(
                (-1) ** subset.bit_count()
                * agreement_counts[self.agreeing & group | subset, compared]
                for subset in field_subsets(self.differing & group)
            )
            probability *= pair_count / agreement_counts[0, compared]
        return probability
