"""A ledger of quality rules: each rule is evaluated once, policies only read bits.

``measure`` reads every text once.  ``ledger`` stores the measurements, and one
bit for each rule that a document fails.  A policy is a named version of the
set of rules in force, so a change of policy is one comparison of integers on
the stored ledger.  ``ablation`` counts what each rule of a policy costs.

Defined results: a null, empty or blank text has zeros everywhere and fails the
rule for short texts.  Repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.text import SPACED, U64, Hashes, covered, find_words, pieces, word_hashes

REPEAT_WINDOW = 8
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_TEXT_BITS = 12
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# What makes a document fail, by rule; the bit of a rule is its place in this list.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 14 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """The rules that one version of a policy puts in force."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
PROSE = Policy("prose-1", tuple(RULES))


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(marks, dtype=np.int64))
    return total[bounds[1:]] - total[bounds[:-1]]


def _lines(data: bytes) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier one."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _measure(texts: pa.Array) -> pa.Array:
    parts = []
    for piece in pieces(texts, most=1 << _TEXT_BITS):
        words = find_words(piece.data, piece.bounds, SPACED)
        characters = SPACED[piece.data] & (piece.data & 0xC0 != 0x80)
        starts = np.flatnonzero(words.room(REPEAT_WINDOW))
        text = (np.searchsorted(words.bounds, starts, "right") - 1).astype(U64)
        windows = Hashes(word_hashes(piece.data, words)).between(starts, starts + REPEAT_WINDOW)
        windows = (text << U64(64 - _TEXT_BITS)) | (windows >> U64(_TEXT_BITS))
        order = np.argsort(windows)
        same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
        repeated = covered(starts[np.unique(np.concatenate([order[same], order[same + 1]]))], REPEAT_WINDOW, len(words.starts))
        data = piece.data.tobytes()
        lines = np.array([_lines(data[start:end]) for start, end in zip(piece.bounds, piece.bounds[1:])], dtype=np.int64)
        columns = [np.diff(words.bounds), _per_text(characters, piece.bounds), _per_text(SYMBOLS[piece.data], piece.bounds),
                   lines[:, 0], lines[:, 1], _per_text(repeated, words.bounds)]
        parts.append(pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(values), pa.int64()) for values in columns], MEASURES))
    return pa.concat_arrays(parts)


def measure(docs: DataFrame) -> DataFrame:
    """Every document with its measurements."""
    found = F.arrow_udf(_measure, f"struct<{', '.join(f'{name}: long' for name in MEASURES)}>")
    kept = [name for name in docs.columns if name not in MEASURES]
    return docs.withColumn("measured", found("text")).select(*kept, "measured.*")


def ledger(docs: DataFrame) -> DataFrame:
    """Every document with its measurements and ``failures``, one bit for each failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << place)).otherwise(0) for place, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).withColumn("failures", failures.cast("long"))


def passes(policy: Policy, failures: Column | str = "failures") -> Column:
    """Whether a document fails no rule of the policy."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    return failures.bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that no other rule would reject."""
    broken = F.col("failures").bitwiseAND(F.lit(policy.mask))
    counts = entries.groupBy(broken.alias("broken")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit")) for rule in policy.rules]))
    return (counts.select("broken", "count", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(F.col("broken").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("broken") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("failed_alone")))
