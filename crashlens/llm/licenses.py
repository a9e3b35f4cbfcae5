"""License notices in documents, found by MinHash bands over overlapping windows.

A text is read as word shingles, and cut into windows that overlap by half, so
that a notice lies whole in one of them.  Windows and notices get MinHash
signatures; those that agree in a band meet in an equality join, and the share of
the notice's shingles in the window is then counted exactly.  A window is at most
four times as long as the notice, so a match shares at least 0.18 of all shingles
of both; with 64 bands of one hash each, 1 in 300,000 matches isn't retrieved.

Everything is a DataFrame expression.  Texts, and then windows, that lack the
shingles of which every match has one are left out before the signatures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS, LEAST_CONTAINED, LEAST_TELLING, BANDS = 5, 0.8, 2, 64

GNU = {
    "GPL": "GNU General Public License",
    "LGPL": "GNU Lesser General Public License",
    "AGPL": "GNU Affero General Public License",
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices(short: str, version: str) -> list[tuple[str, str]]:
    """Short and long notices of one GNU license, for this version only and for later ones too."""
    name, number = GNU[short], version.removesuffix(".0")
    only, later = f"{short}-{version}", f"{short}-{version}-or-later"
    program = f"This program is free software: you can redistribute it and/or modify it under the terms of the {name}"
    published = "as published by the Free Software Foundation"
    numbers = dict.fromkeys([f"version {number}", f"version {version}", f"v{number}", version])
    named = [*(f"the {name} {n}" for n in numbers), f"the GNU {short} version {number}"]
    return [
        *((only, f"under {n}") for n in named),
        *((later, f"under {n} or {after}") for n in named for after in ("later", "any later version", "(at your option) any later version")),
        (only, f"{program} version {number} {published}."),
        (only, f"{program} {published}, version {number} of the License."),
        (later, f"{program} {published}, either version {number} of the License, or (at your option) any later version."),
    ]


_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_TWO = f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_FREE_USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Notices by which works state their license, by SPDX identifier.
NOTICES = [
    *(("MIT", f"{stated} under the MIT License.") for stated in ("Released", "Licensed", "Distributed", "Available", "Published")),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "under the Apache License, Version 2.0."),
    ("Apache-2.0", "under the Apache License 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    *(notice for short, version in (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")) for notice in _gnu_notices(short, version)),
    # The sentence that all BSD licenses begin with doesn't tell which one it is.
    ("LicenseRef-BSD", _BSD),
    ("BSD-2-Clause", f"{_BSD_TWO} This software is provided"),
    ("BSD-3-Clause", f"{_BSD_TWO} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. This software is provided"),
    ("ISC", f"{_FREE_USE}, provided that the above copyright notice and this permission notice appear in all copies. The software is provided \"as is\""),
    ("0BSD", f"{_FREE_USE}. The software is provided \"as is\""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "under the Mozilla Public License 2.0"),
    ("MPL-2.0", "under the Mozilla Public License, version 2.0"),
    *((f"CC-{code}-{version}", f"under CC {code} {version}.") for code in CREATIVE_COMMONS for version in ("3.0", "4.0")),
    *((f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International") for code, name in CREATIVE_COMMONS.items()),
    *((f"CC-{code}-3.0", f"Creative Commons {name} 3.0 Unported") for code, name in CREATIVE_COMMONS.items()),
]


def _over_words(text: Column, shingle: callable) -> Column:
    """``shingle`` of every five consecutive words of ``text``; words are runs of letters and digits."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    # The array around the words makes them a variable, computed once for each text.
    each = F.transform(
        F.array(words),
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(0))),
            lambda first, at: shingle(first, *(F.get(w, at + k) for k in range(1, SHINGLE_WORDS))),
        ),
    )
    return each[0]


def _hashes(text: Column) -> Column:
    return _over_words(text, F.xxhash64)


def _signature(shingles: Column) -> Column:
    """The smallest hash of the shingles under each of :data:`BANDS` hash functions, with its number."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.struct(
            band.alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band))).alias("least")
        ),
    )


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Each notice's ``license``, distinct ``wanted`` shingles, and the power of two that its windows overlap by.

    ``telling`` holds, for every similar notice of another license, the shingles
    that only this one has; ``longer`` lists those among them that include it.
    """
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in notices])
    listed = spark.range(1, numPartitions=1).select(F.posexplode(rows).alias("notice", "row")).select("notice", "row.*")
    # With repeats, which count for the length.
    shingles = listed.withColumn("all", _over_words(F.col("text"), lambda *words: F.concat_ws(" ", *words)))
    about = F.struct("notice", "license", "text", F.array_distinct("all").alias("wanted"), F.size("all").alias("length"))
    every = shingles.where(F.size("all") > 0).agg(F.collect_list(about).alias("every"))
    similar = F.filter(
        "every",
        lambda other: (other.license != F.col("license"))
        & (F.size(F.array_intersect("wanted", other.wanted)) >= F.size("wanted") / 2),
    )
    return (
        every.select("every", F.explode("every").alias("row"))
        .select("every", "row.*")
        .withColumn("similar", similar)
        .select(
            "notice",
            "license",
            "text",
            "wanted",
            F.array_distinct(
                F.filter(
                    F.transform("similar", lambda other: F.array_except("wanted", other.wanted)),
                    lambda own: F.size(own) > 0,
                )
            ).alias("telling"),
            F.transform(
                F.filter("similar", lambda other: F.size(F.array_except("wanted", other.wanted)) == 0),
                lambda other: other.notice,
            ).alias("longer"),
            F.pow(F.lit(2), F.ceil(F.log2("length"))).cast("int").alias("reach"),
        )
    )


def _needed(shingles: list) -> list:
    """So many of a notice's last shingles that every match has one of them."""
    may_miss = sum(found / len(shingles) >= LEAST_CONTAINED for found in range(len(shingles)))
    return shingles[-1 - may_miss :]


def find_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Documents with a license notice: ``key``, ``license`` and ``contained`` (the share of the notice found).

    One row for each document and license, with the best match; at least 0.8 of
    a notice's shingles must be there, among them two (or the only one) of those
    that tell it from each similar notice of another license.  A notice that is
    part of a longer one doesn't count beside it.  Letter case, punctuation and line
    breaks don't matter.  Null texts and texts of fewer than five words have none.
    """
    spark = docs.sparkSession
    known = notice_table(spark, notices)
    # The notices are a list in the driver's memory, so all that is made of them is small.
    listed = known.select("wanted", F.array_distinct(_hashes(F.col("text"))).alias("hashes")).collect()
    any_hash = F.array(*map(F.lit, sorted({h for row in listed for h in _needed(row.hashes)}))).cast("array<bigint>")
    any_wanted = F.array(*map(F.lit, sorted({s for row in listed for s in _needed(row.wanted)}))).cast("array<string>")
    reaches = sorted({row.reach for row in known.select("reach").collect()}) or [1]

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    possible = rows.where(F.arrays_overlap(_hashes(F.col("text")), any_hash))
    shingles = possible.select("key", _over_words(F.col("text"), lambda *words: F.concat_ws(" ", *words)).alias("all"))
    by_reach = shingles.select("key", "all", F.explode(F.array(*map(F.lit, reaches))).alias("reach"))
    starts = by_reach.select("key", "all", "reach", F.explode(F.sequence(F.lit(1), F.size("all"), F.col("reach"))).alias("at"))
    windows = starts.select("key", "reach", F.slice("all", F.col("at"), 2 * F.col("reach")).alias("window")).where(
        F.arrays_overlap("window", any_wanted)
    )
    banded = windows.select("key", "reach", "window", F.explode(_signature(F.col("window"))).alias("b"))
    about = ["notice", "license", "wanted", "telling", "longer", "reach"]
    signed = known.select(*about, F.explode(_signature(F.col("wanted"))).alias("b"))
    retrieved = (
        banded.select("key", "reach", "window", "b.*")
        .join(F.broadcast(signed.select(*about, "b.*")), ["reach", "band", "least"])
    )
    share = F.size(F.array_intersect("window", "wanted")) / F.size("wanted")
    told_apart = F.forall(
        "telling", lambda own: F.size(F.array_intersect("window", own)) >= F.least(F.size(own), F.lit(LEAST_TELLING))
    )
    matches = (
        retrieved.withColumn("contained", share)
        .where((F.col("contained") >= LEAST_CONTAINED) & told_apart)
        .groupBy("key", "notice", "license", "longer")
        .agg(F.max("contained").alias("contained"))
    )
    # A text has at most one entry for each notice.
    by_text = matches.groupBy("key").agg(
        F.collect_list(F.struct("notice", "license", "longer", "contained")).alias("all")
    )
    whole = F.filter("all", lambda m: ~F.arrays_overlap(m.longer, F.transform("all", lambda other: other.notice)))
    return (
        by_text.select("key", F.explode(whole).alias("m"))
        .groupBy(F.col("key").alias(key), F.col("m.license").alias("license"))
        .agg(F.max("m.contained").alias("contained"))
    )
