"""License notices against a plain search for their shingles."""

from __future__ import annotations

import random
import re

from crashlens.llm import licenses


def shingle(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[k : k + 5]) for k in range(len(words) - 4)]


NOTICES = [(name, set(shingle(notice)), len(shingle(notice))) for name, notice in licenses.NOTICES]


def plain_matches(text: str | None) -> dict[str, float]:
    """Best share of each notice's shingles in any equally long stretch of a text that holds one notice."""
    all_shingles = shingle(text or "")
    there = set(all_shingles)
    matched: list[tuple[str, set, float]] = []
    for name, wanted, length in NOTICES:
        if len(wanted & there) < 0.8 * len(wanted):
            continue
        stretches = (all_shingles[at : at + length] for at in range(len(all_shingles)))
        share = max(len(wanted.intersection(stretch)) / len(wanted) for stretch in stretches)
        others = [w for other, w, _ in NOTICES if other != name and 2 * len(wanted & w) >= len(wanted)]
        told_apart = all(len((wanted - w) & there) >= min(2, len(wanted - w)) for w in others)
        if share >= 0.8 and told_apart:
            matched.append((name, wanted, share))
    found: dict[str, float] = {}
    for name, wanted, share in matched:
        if not any(other != name and wanted <= w for other, w, _ in matched):
            found[name] = max(found.get(name, 0), share)
    return found


def test_against_a_plain_search(spark):
    rng = random.Random(8)
    filler = lambda n: " ".join(rng.choice(["lorem", "ipsum", "the", "license", "under"]) for _ in range(n))
    texts: list[str | None] = [None, "", "MIT License", "the MIT License " * 50]
    for _, notice in licenses.NOTICES * 3:
        changed = notice.upper().replace(" ", "\n", 3) if rng.random() < 0.5 else notice
        texts.append(f"{filler(rng.randrange(200))}. {changed} {filler(rng.randrange(90))}")
        words = notice.split()
        words[len(words) // 2] = "other"  # one changed word spoils five shingles: a long notice still matches
        texts.append(filler(30) + " " + " ".join(words))
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, license string")
    found: dict[int, dict[str, float]] = {}
    for row in licenses.find_licenses(docs).collect():
        assert row.license not in found.setdefault(row.doc_id, {})
        found[row.doc_id][row.license] = row.contained
    assert found == {k: m for k, t in enumerate(texts) if (m := plain_matches(t))}


def test_common_wordings_get_their_own_license(spark):
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as"
        " published by the Free Software Foundation; either version {} of the License, or (at your option) any later"
        " version. See the GNU General Public License for more details."
    )
    conditions = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,"
        " this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the"
        " above copyright notice, this list of conditions and the following disclaimer in the documentation and/or"
        " other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"
    )
    endorsement = (
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
        " promote products derived from this software without specific prior written permission. "
    )
    fee = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    expected = {
        "This project is licensed under the MIT License": {"MIT"},
        "Licensed under the Apache License 2.0": {"Apache-2.0"},
        "This software is licensed under the GNU General Public License, version 3": {"GPL-3.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "It is under the GNU General Public License, version 2 or later.": {"GPL-2.0-or-later"},
        "It is under the GNU General Public License, version 2 or the MIT License.": {"GPL-2.0"},
        "Licensed under CC BY 4.0": {"CC-BY-4.0"},
        "Licensed under CC BY-NC-SA 4.0": {"CC-BY-NC-SA-4.0"},
        header.format("General Public License", 1): set(),
        header.format("General Public License", 2): {"GPL-2.0-or-later"},
        header.format("General Public License", 3): {"GPL-3.0-or-later"},
        header.format("Lesser General Public License", 3): {"LGPL-3.0-or-later"},
        header.format("Affero General Public License", 3): {"AGPL-3.0-or-later"},
        conditions.format(""): {"BSD-2-Clause"},
        conditions.format(endorsement): {"BSD-3-Clause"},
        conditions[:140]: {"LicenseRef-BSD"},
        f"{fee}, provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"},
        f'{fee}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES': {"0BSD"},
    }
    found: dict[str, set] = {text: set() for text in expected}
    for row in licenses.find_licenses(spark.createDataFrame([(t, t) for t in expected], "doc_id string, text string")).collect():
        found[row.doc_id].add(row.license)
    assert found == expected


def test_runs_without_python_workers(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.")], "doc_id long, text string")
    plan = licenses.find_licenses(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
