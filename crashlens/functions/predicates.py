"""Reusable ``Column`` predicates over crash-table labels.

All comparisons are exact and case-sensitive unless a name says otherwise, and
follow SQL three-valued logic: a predicate on a null label is null, which a
filter treats as false.  Every builder returns a plain Spark expression, so it
stays inside whole-stage code generation and can be pushed into scans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Licence types that count as a licensed driver.
LICENSED_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
# Licence classes that do not count as a valid licence.
INVALID_LICENCE_CLASSES = ("UNLICENSED", "UNKNOWN")
# Proofs of financial responsibility that count as insurance.
INSURED_TYPES = ("PROOF OF LIABILITY INSURANCE", "LIABILITY INSURANCE POLICY")
# Damage-level labels that are never severe, although they sort after "DAMAGED 4".
NON_DAMAGE_LEVELS = ("NA", "NO DAMAGE", "INVALID VALUE")
# Damage level that a severe label must sort after, as text.
SEVERE_AFTER_LEVEL = "DAMAGED 4"
# Damaged-property text meaning "no damaged property".
NO_PROPERTY_LABEL = "NONE"
# A damage level label: "DAMAGED ", a number, then nothing or a space and any text.
DAMAGE_LEVEL_PATTERN = r"(?s)^DAMAGED ([0-9]+)(?: .*)?\z"
# Damage-level columns and contributing-factor columns of units.
DAMAGE_LEVEL_COLUMNS = ("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")
CONTRIB_FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID")


def any_of(conditions: Iterable[Column]) -> Column:
    """Disjunction of ``conditions`` (three-valued ``OR``)."""
    items = list(conditions)
    out = items[0]
    for item in items[1:]:
        out = out | item
    return out


def contains_any(columns: Iterable[str], text: str) -> Column:
    """True when any of ``columns`` contains ``text`` (case-sensitive)."""
    return any_of(F.col(c).contains(text) for c in columns)


def is_licensed(column: str = "DRVR_LIC_TYPE_ID") -> Column:
    """The person holds a driver or commercial driver licence."""
    return F.col(column).isin(*LICENSED_TYPES)


def has_valid_licence_class(column: str = "DRVR_LIC_CLS_ID") -> Column:
    """The licence class is present and neither unlicensed nor unknown."""
    return F.col(column).isNotNull() & ~F.col(column).isin(*INVALID_LICENCE_CLASSES)


def is_insured(column: str = "FIN_RESP_TYPE_ID") -> Column:
    """The unit shows proof of liability insurance."""
    return F.col(column).isin(*INSURED_TYPES)


def damage_level_sorts_severe(column: str) -> Column:
    """A damage level that sorts after ``DAMAGED 4`` as text and is a real level.

    Text order means ``DAMAGED 5``, ``DAMAGED 4 `` (trailing space) and
    ``damaged 5`` qualify while ``DAMAGED 10`` does not; the three non-levels
    ``NA``, ``NO DAMAGE`` and ``INVALID VALUE`` sort after ``DAMAGED 4`` too and
    are excluded by name.
    """
    c = F.col(column)
    return c.isNotNull() & (c > F.lit(SEVERE_AFTER_LEVEL)) & ~c.isin(*NON_DAMAGE_LEVELS)


def is_severe_by_text(columns: Iterable[str] = DAMAGE_LEVEL_COLUMNS) -> Column:
    """Either damage-level column is severe in text order."""
    return any_of(damage_level_sorts_severe(c) for c in columns)


def damage_level_above(column: str, level: int = 4) -> Column:
    """The label is ``DAMAGED <n>`` (then nothing, or a space and more text) with n > level.

    The number is compared without converting it, so arbitrarily long digit
    strings are handled: leading zeros are dropped, and a number with more
    digits than ``level`` is larger.
    """
    c = F.col(column)
    digits = F.regexp_extract(c, DAMAGE_LEVEL_PATTERN, 1)
    trimmed = F.regexp_replace(digits, r"^0+", "")
    bound = str(level)
    return (
        c.isNotNull()
        & (F.length(digits) > 0)
        & (
            (F.length(trimmed) > len(bound))
            | ((F.length(trimmed) == len(bound)) & (trimmed > F.lit(bound)))
        )
    )


def is_severe_by_level(columns: Iterable[str] = DAMAGE_LEVEL_COLUMNS, level: int = 4) -> Column:
    """Either damage-level column names a level above ``level``."""
    return any_of(damage_level_above(c, level) for c in columns)


def is_no_property_record(column: str = "DAMAGED_PROPERTY") -> Column:
    """A damages row recording no damaged property: null or exactly ``NONE``."""
    return F.col(column).isNull() | (F.col(column) == F.lit(NO_PROPERTY_LABEL))


def is_property_damage(column: str = "DAMAGED_PROPERTY") -> Column:
    """A damages row naming real property: present and not ``none`` after trim and case folding."""
    c = F.col(column)
    return c.isNotNull() & (F.upper(F.trim(c)) != F.lit(NO_PROPERTY_LABEL))


def mentions_alcohol(columns: Iterable[str] = CONTRIB_FACTOR_COLUMNS) -> Column:
    """Either contributing factor mentions ``ALCOHOL`` (case-sensitive)."""
    return contains_any(columns, "ALCOHOL")
