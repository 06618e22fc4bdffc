"""Rule-based quality filtering as a short-circuit cascade.

A document is kept if no rule rejects it, so rules can run in any order and each only needs to
evaluate documents that passed the earlier ones. Profiling a sample measures the cost of each text
scan and which rules reject which documents. Rules then run in descending order of rejections per
second. The sample affects only the rule order, never whether a document is kept.
"""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tasks import (
    Columns,
    arrow_schema,
    to_record_batch,
    chunks,
    map_batches,
    sample_texts,
    with_text_results,
)
from airshed.llm.text_measures import SCANS, Scan
from airshed.llm.texts import Texts

SAMPLE_ROWS = 4_000


@dataclass(frozen=True)
class Rule:
    """A quality rule. `rejects` takes one array per measure and returns a mask of failures."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., np.ndarray]

    def apply(self, values: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return a mask of failing documents. `values` must include this rule's measures."""
        return self.rejects(*(values[name] for name in self.measures))


def at_least(name: str, measure: str, minimum: int) -> Rule:
    """Build a rule that rejects documents whose `measure` is below `minimum`."""
    return Rule(name, (measure,), lambda values: values < minimum)


def at_most_percent(name: str, part: str, percent: int, whole: str) -> Rule:
    """Build a rule that rejects documents whose measure `part` exceeds `percent`% of `whole`."""
    return Rule(
        name, (part, whole), lambda counts, totals: 100 * counts > percent * totals
    )


TOO_SHORT = at_least("too_short", "n_words", 50)
REPETITIVE = at_most_percent("repetitive", "n_repeat_words", 50, "n_words")
RULES = (
    TOO_SHORT,
    REPETITIVE,
    at_most_percent("repeated_lines", "n_dup_lines", 50, "n_lines"),
    at_most_percent("many_symbols", "n_symbols", 10, "n_words"),
    at_most_percent("shouting", "n_capitals", 50, "n_letters"),
    Rule(
        "few_letters",
        ("n_letters", "word_chars"),
        lambda letters, chars: 2 * letters < chars,
    ),
    Rule(
        "tiny_words", ("word_chars", "n_words"), lambda chars, words: chars < 2 * words
    ),
    Rule(
        "huge_words", ("word_chars", "n_words"), lambda chars, words: chars > 15 * words
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """CPU seconds per scan and joint rule rejection counts, measured on a sample.

    `outcomes` maps each set of rule names to the number of documents failing exactly those rules.
    """

    seconds: Mapping[Scan, float]
    outcomes: Mapping[frozenset[str], int]


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the measures named in `report` to every row.

    Reported measures are computed for all documents; others only when the cascade needs them.
    `rejected_by` is null or the first failing rule in cascade order, so it can vary between runs
    when multiple rules fail. All measures are 0 for null or empty text, which the default rules
    reject as too short. Rows are evaluated independently, including duplicates. Other columns are
    preserved unless an output column has the same name. Empty input produces an empty result.
    """
    cascade = order_rules(rules, profile_rules(docs, rules, sample_rows), report)
    ddl = ", ".join(
        [*(f"{name} bigint" for name in report), "kept boolean, rejected_by string"]
    )
    return with_text_results(
        docs, ddl, lambda texts: run_cascade(texts, cascade, report)
    )


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> RuleProfile:
    """Run all rules on about `sample_rows` documents, timing the scans on the executors."""
    scans = _get_required_scans(name for rule in rules for name in rule.measures)
    ddl = "scan int, rules array<string>, amount double"
    schema = arrow_schema(ddl)

    def profile_texts(texts: Texts) -> Iterator[tuple]:
        values = {}
        for scan_index, scan in enumerate(scans):
            start_time = time.thread_time()
            values.update(zip(scan.measures, scan.run(texts)))
            yield scan_index, None, time.thread_time() - start_time
        failure_matrix = np.column_stack([rule.apply(values) for rule in rules])
        for mask, count in zip(*np.unique(failure_matrix, axis=0, return_counts=True)):
            yield None, [
                rule.name for rule, failed in zip(rules, mask) if failed
            ], float(count)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches if rules):
            for rows in chunks(texts):
                yield to_record_batch(
                    schema, list(zip(*profile_texts(Texts.of(texts[rows]))))
                )

    metrics = map_batches(sample_texts(docs, sample_rows), profile_batches, ddl)
    totals = metrics.groupBy("scan", "rules").agg(F.sum("amount")).collect()
    return RuleProfile(
        seconds={scans[scan]: total for scan, _, total in totals if scan is not None},
        outcomes={
            frozenset(names): int(total)
            for scan, names, total in totals
            if scan is None
        },
    )


def order_rules(
    rules: Sequence[Rule], profile: RuleProfile, report: Sequence[str] = ()
) -> list[Rule]:
    """Order rules greedily by descending rejections per unit cost; ties keep their input order.

    Rejections and cost are both marginal: they exclude documents rejected by earlier rules and
    scans that have already run.
    """
    scheduled_scans, outcomes = set(_get_required_scans(report)), dict(profile.outcomes)

    def score_rule(rule: Rule) -> float:
        rejections = sum(
            count for names, count in outcomes.items() if rule.name in names
        )
        new_scans = set(_get_required_scans(rule.measures)) - scheduled_scans
        # Add a 0.5 pseudocount so that rules with no rejections in the sample are ordered by cost.
        return (rejections + 0.5) / (
            sum(profile.seconds.get(scan, 0) for scan in new_scans) + 1e-9
        )

    cascade, remaining = [], list(rules)
    while remaining:
        best = max(remaining, key=score_rule)
        remaining.remove(best)
        cascade.append(best)
        scheduled_scans.update(_get_required_scans(best.measures))
        outcomes = {
            names: count for names, count in outcomes.items() if best.name not in names
        }
    return cascade


def run_cascade(
    texts: Texts, cascade: Sequence[Rule], report: Sequence[str] = ()
) -> Columns:
    """Return the reported measures, `kept` and `rejected_by` for a batch of texts."""
    values: dict[str, np.ndarray] = {}
    keep_mask = np.ones(len(texts), bool)
    rejected_by = np.full(len(texts), None)

    def compute_measures(names: Iterable[str]) -> None:
        for scan in _get_required_scans(name for name in names if name not in values):
            remaining_texts = (
                texts if keep_mask.all() else texts.take(np.flatnonzero(keep_mask))
            )
            for name, counts in zip(scan.measures, scan.run(remaining_texts)):
                values[name] = np.zeros(len(texts), np.int64)
                values[name][keep_mask] = counts

    compute_measures(report)
    for rule in cascade:
        compute_measures(rule.measures)
        failed = keep_mask & rule.apply(values)
        rejected_by[failed], keep_mask[failed] = rule.name, False
    return [*(values[name] for name in report), keep_mask, rejected_by]


def _get_required_scans(measures: Iterable[str]) -> list[Scan]:
    scan_by_measure = {name: scan for scan in SCANS for name in scan.measures}
    return list(dict.fromkeys(scan_by_measure[name] for name in measures))
