"""Quality measures against a plain count, and the shrunk host rates."""

from __future__ import annotations

import random
import re
from collections import Counter

from crashlens.llm import host_rules


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    duplicates = sum(line in lines[:k] for k, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)


def test_measures(spark):
    rng = random.Random(3)
    texts = [None, "", " \t", "a a a a", "a b c a b", "x\ny\nx\n \n \nx ", "é ü#*< b", "a b c\na b c\r\na b c"]
    texts += ["".join(rng.choices(["a", "b", "é", " ", " ", "\n", "#", "\x0b"], k=80)) for _ in range(60)]
    rows = [(k, t, None, k) for k, t in enumerate(texts)] + [(0, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long")
    found = host_rules.judge_documents(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row[m] for m in host_rules.MEASURES) == plain_measures(texts[row.doc_id]), texts[row.doc_id]


def test_windows_beyond_three_codes_in_one_integer():
    import numpy as np

    codes = np.array([5, 6, 7, 1, 5, 6, 7, 2])
    assert host_rules._repeated_words(codes, 10) == host_rules._repeated_words(codes, 1 << 22) == 6


def test_a_bad_host_is_rejected_and_a_small_one_shrunk(spark):
    good = " ".join(f"w{k}" for k in range(60))
    # Made-up hosts: "bad" fails nine times in ten, "tiny" has one failure only.
    rows = [("bad", "x" if k % 10 else good) for k in range(200)]
    rows += [(f"good{k % 20}", good if k % 50 else "x") for k in range(2000)] + [("tiny", "x"), ("tiny", good)]
    docs = spark.createDataFrame([(k, s, t) for k, (s, t) in enumerate(rows)], "doc_id long, source string, text string")
    judged = host_rules.judge_documents(docs).join(docs, "doc_id")
    assert judged.where("source = 'bad' and kept").count() == 0
    assert judged.where("source like 'good%' and not kept and not base_failed").count() == 0
    assert judged.where("source = 'tiny' and kept").count() == 1
    assert judged.where("source = 'tiny' and host_rate < 0.5").count() == 2


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert host_rules.judge_documents(empty).count() == 0
