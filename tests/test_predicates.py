"""Label predicates against plain-Python statements of the same rules, on generated labels.

All labels are made up for the test: damage levels with leading zeros, long
numbers, trailing spaces, line breaks and other case, damaged-property texts
with outer spaces, and charge texts with outer white space.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from crashlens.functions import predicates as P


def _damage_labels(rng: random.Random, n: int) -> list[str | None]:
    suffixes = ["", " ", " HIGHEST", "\n", " X\nY", "X", "  ", " 9", "\t"]
    fixed = ["NA", "NO DAMAGE", "INVALID VALUE", "UNKNOWN", "damaged 5", "DAMAGED", "DAMAGED ", "DAMAGED 4 ", None]
    out = list(fixed)
    for _ in range(n):
        digits = "".join(rng.choice("0123456789") for _ in range(rng.choice([1, 1, 1, 2, 3, 25])))
        prefix = rng.choice(["DAMAGED ", "DAMAGED ", "Damaged ", "DAMAGED  ", " DAMAGED "])
        out.append(prefix + rng.choice(["", "0", "00"]) + digits + rng.choice(suffixes))
    return out


def _level_above(label: str | None, level: int) -> bool:
    if label is None:
        return False
    match = re.fullmatch(r"DAMAGED ([0-9]+)( .*)?", label, flags=re.S)
    return bool(match) and int(match.group(1)) > level


def _severe_by_text(label: str | None) -> bool:
    return label is not None and label > "DAMAGED 4" and label not in P.NON_DAMAGE_LEVELS


def test_damage_level_predicates(spark):
    labels = _damage_labels(random.Random(7), 3000)
    df = spark.createDataFrame([(i, label) for i, label in enumerate(labels)], "i int, VEH_DMAG_SCL_1_ID string")
    got = df.select(
        "i",
        F.coalesce(P.damage_level_above("VEH_DMAG_SCL_1_ID", 4), F.lit(False)).alias("above"),
        F.coalesce(P.damage_level_sorts_severe("VEH_DMAG_SCL_1_ID"), F.lit(False)).alias("text"),
    ).collect()
    for row in got:
        label = labels[row["i"]]
        assert row["above"] == _level_above(label, 4), repr(label)
        assert row["text"] == _severe_by_text(label), repr(label)
