"""Quality rules whose cutoffs carry a statistical guarantee on good texts lost.

Each rule rejects a text when one measure lies above a cutoff. Cutoffs are not set by hand: a
labelled holdout decides them, separately for short, medium and long texts. A cutoff may only be
used when an exact binomial test shows that it rejects at most an allowed share of good texts, and
the test level is divided by the number of rules and strata, so the guarantee holds for all of
them together. Where the labels are too few to prove that, the rule rejects nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Measures between 0 and 1; high values speak against a text.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_phrase_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_word_share": "1 - n_distinct_words / greatest(n_words, 1)",
    "upper_case_share": "n_upper / greatest(n_upper + n_lower, 1)",
}
STEPS = 50
# Smallest word count of each stratum.
STRATA = (0, 200, 1000)

# A lost share of good texts counts so many times as much as an equal share of bad texts kept.
GOOD_TEXT_WEIGHT = 10

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Cutoff:
    """Texts of a stratum whose measure is above ``value`` are rejected."""

    stratum: int
    measure: str
    value: float


def binomial_tail(hits: int, trials: int, rate: float) -> float:
    """Exact probability of at most ``hits`` events in ``trials`` at the given rate."""
    log_choose = [
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) for k in range(hits + 1)
    ]
    logs = [c + k * math.log(rate) + (trials - k) * math.log1p(-rate) for k, c in enumerate(log_choose)]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def stratum() -> Column:
    out = F.lit(0)
    for number, least in enumerate(STRATA[1:], 1):
        out = F.when(F.col("n_words") >= least, number).otherwise(out)
    return out


def base_failed() -> Column:
    """Fixed rules: under 50 words, or over half of the words in repeated three-word phrases."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def choose_cutoffs(
    stats: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05, error_level: float = 0.05
) -> list[Cutoff]:
    """Cutoffs proven on all labelled texts that the fixed rules let pass.

    ``stats`` has the counts of each text, ``labels`` its ``quality`` (1 good, 0 bad); rows
    without a label, and labels without a text, do not count. For each stratum and measure the
    cutoffs are tested from the mildest on, each at the corrected level, and testing stops at the
    first that fails. Of those that pass, the one that best separates bad from good texts is
    used, the milder one in a tie.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("good"))
    measures = ", ".join(f"'{name}', {sql}" for name, sql in MEASURES.items())
    counted = (
        stats.where(~base_failed())
        .join(marked, "doc_id")
        .withColumn("stratum", stratum())
        .select("stratum", "good", F.expr(f"stack({len(MEASURES)}, {measures}) as (measure, share)"))
        .groupBy("stratum", "measure", F.ceil(F.col("share") * STEPS).cast("int").alias("step"))
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
        .collect()  # at most strata x measures x steps rows
    )
    tests = len(STRATA) * len(MEASURES)
    allowed = max_false_rejection / len(MEASURES)
    out = []
    for part in range(len(STRATA)):
        for measure in MEASURES:
            rows = [r for r in counted if (r.stratum, r.measure) == (part, measure)]
            good, bad = sum(r.good for r in rows), sum(r.bad for r in rows)
            best, gain = None, 0.0
            for step in range(STEPS - 1, -1, -1):
                lost = sum(r.good for r in rows if r.step > step)
                if not good or binomial_tail(lost, good, allowed) > error_level / tests:
                    break
                caught = sum(r.bad for r in rows if r.step > step)
                worth = caught / bad - GOOD_TEXT_WEIGHT * lost / good if bad else 0
                if worth > gain:
                    best, gain = step, worth
            if best is not None:
                out.append(Cutoff(part, measure, best / STEPS))
    return out


def apply_rules(stats: DataFrame, cutoffs: list[Cutoff]) -> DataFrame:
    """``stats`` with ``base_failed`` and ``kept``: false if a fixed rule or a cutoff rejects."""
    rejected = F.lit(False)
    for c in cutoffs:
        above = F.ceil(F.expr(MEASURES[c.measure]) * STEPS) > round(c.value * STEPS)
        rejected = rejected | ((stratum() == c.stratum) & above)
    return stats.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~rejected})
