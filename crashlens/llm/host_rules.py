"""Quality rules for documents, and for the hosts they come from.

Each document is measured and tested against simple rules.  The failures are
then counted by host, and each host's failure rate is shrunk towards the rate of
all hosts with a beta prior fitted to the hosts themselves: a host with few
documents says little about its quality, one with many speaks for itself.  All
documents of a host whose shrunk rate is too high are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.batches import offsets_of, sliced, split_words
from crashlens.llm.vocabulary import word_codes
from crashlens.sources.sinks import written

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Hosts with a higher shrunk failure rate are rejected.
MAX_HOST_RATE = 0.5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(codes: np.ndarray, distinct: int) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    if len(codes) < 4:
        return 0
    codes = codes.astype(np.int64)
    pairs = codes[:-1] * distinct + codes[1:]
    if distinct >= 1 << 21:  # three codes don't fit one integer
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * distinct + codes[2:]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(codes), bool)
    found = np.concatenate((order[1:][same], order[:-1][same]))
    for k in range(3):
        repeated[found + k] = True
    return int(repeated.sum())


def _repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = text.split("\n")
    if len(lines) == 1:
        return 0
    lines = [line for line in lines if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def measure_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", host: str = "source") -> DataFrame:
    """Measures of every whole text: ``key``, ``host`` and :data:`MEASURES`; all 0 for a null text.

    ``word_chars`` counts characters in words, ``n_symbols`` those of
    :data:`SYMBOLS`, ``n_dup_lines`` lines with a word that equal an earlier
    line, and ``n_repeat_words`` the words in three-word windows that occur at
    least twice in the text.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 4 << 20):
            texts = pc.fill_null(batch.column("text"), "")
            words, counts = split_words(texts)
            distinct, codes = word_codes(words)
            cuts = offsets_of(counts).tolist()
            chars = np.concatenate(([0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)))
            symbols = sum(pc.count_substring(texts, s).to_numpy(zero_copy_only=False).astype(np.int64) for s in SYMBOLS)
            columns = [
                batch.column("key"),
                batch.column("host"),
                pa.array(counts, pa.int64()),
                pa.array(chars[cuts[1:]] - chars[cuts[:-1]], pa.int64()),
                pa.array(symbols, pa.int64()),
                pa.array([_repeated_lines(t) for t in texts.to_numpy(zero_copy_only=False)], pa.int64()),
                pa.array([_repeated_words(codes[a:b], len(distinct)) for a, b in zip(cuts, cuts[1:])], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "host", *MEASURES])

    rows = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), F.col(text).alias("text"))
    kinds = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("key", "host")]
    return rows.mapInArrow(measure, ", ".join([*kinds, *(f"{m} long" for m in MEASURES)]))


def failed_rules() -> Column:
    """Too few words, or too large a share of them repeated."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """Each host's documents, failures and shrunk failure rate, from rows with ``host`` and ``base_failed``.

    The prior's mean is the failure rate of all documents; its strength follows
    from how far the hosts' rates lie apart beyond what chance explains.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("base_failed").alias("failures")
    )
    total = hosts.agg(
        F.sum("n").alias("n"),
        F.count("*").alias("hosts"),
        F.sum("failures").alias("failures"),
        F.sum(F.col("failures") * F.col("failures") / F.col("n")).alias("squares"),
    ).first()
    alpha, beta = beta_prior(total.n or 0, total.hosts, total.failures or 0, total.squares or 0.0)
    return hosts.withColumn("host_rate", (F.col("failures") + alpha) / (F.col("n") + alpha + beta))


def beta_prior(n: int, hosts: int, failures: int, squares: float) -> tuple[float, float]:
    """Beta parameters by the method of moments; ``squares`` is the sum of failures² / documents over hosts."""
    mean = (failures + 0.5) / (n + 1)
    between = (squares / n - (failures / n) ** 2 if n else 0.0) - mean * (1 - mean) * hosts / max(n, 1)
    # Hosts that differ no more than by chance get a prior as strong as all documents.
    strength = min(max(n, 1), mean * (1 - mean) / between - 1 if between > 0 else n)
    strength = max(strength, 1.0)
    return mean * strength, (1 - mean) * strength


def judge_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", host: str = "source") -> DataFrame:
    """Measures and verdicts of every document: ``base_failed``, ``kept`` and ``host_rate``.

    A document is kept if it passes the rules and its host's shrunk failure
    rate is at most :data:`MAX_HOST_RATE`.  Documents without a host count as
    those of one host.  One row per input row, repeated rows included.
    """
    measured = written(measure_documents(docs, text, key, host).withColumn("base_failed", failed_rules()), "measures")
    hosts = host_rates(measured).select(F.col("host").alias("of"), "host_rate")
    judged = measured.join(hosts, F.col("host").eqNullSafe(F.col("of")), "left")
    kept = ~F.col("base_failed") & (F.col("host_rate") <= MAX_HOST_RATE)
    return judged.select(F.col("key").alias(key), *MEASURES, "base_failed", kept.alias("kept"), "host_rate")
