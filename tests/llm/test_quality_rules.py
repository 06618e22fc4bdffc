"""Test the rule cascade against a plain Python reference, and test its rule ordering."""

import random
import re
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pyarrow as pa
import pytest

from airshed.llm import quality_rules, queries
from airshed.llm.quality_rules import (
    RULES,
    RuleProfile,
    apply_rules,
    order_rules,
    run_cascade,
)
from airshed.llm.text_measures import SCANS
from airshed.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    documents,
    create_edge_case_documents_df,
    generate_prose,
    split_words,
)

MEASURES = [name for scan in SCANS for name in scan.measures]
RULES_BY_NAME = {rule.name: rule for rule in RULES}


def measured(text: str | None) -> dict[str, int]:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def get_violated_rules(text: str | None) -> set[str]:
    metrics = measured(text)
    return {rule.name for rule in RULES if rule.apply(metrics)}


def test_metrics_match_reference_on_random_texts():
    rng = random.Random(0)
    fragments = [*"aaÉb#|\n\n\r\x0b\xa0\x00   ", "a b c "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    *columns, _, _ = run_cascade(Texts.of(pa.array(texts)), [], MEASURES)
    assert [dict(zip(MEASURES, row)) for row in zip(*columns)] == list(
        map(measured, texts)
    )


def test_sample_documents_match_reference(spark, sample_dir, sample_rows):
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reference_rows = [
        (doc_id, measured(text), get_violated_rules(text))
        for doc_id, text in sample_rows
    ]
    expected = [
        (
            doc_id,
            *map(metrics.get, metric_names),
            bool(violations & {"too_short", "repetitive"}),
            not violations,
        )
        for doc_id, metrics, violations in reference_rows
    ]
    assert_rows_equal(queries.rule_verdicts(spark, sample_dir), expected)


def test_edge_case_rows_match_reference(spark):
    result_df = apply_rules(create_edge_case_documents_df(spark), report=MEASURES)
    expected = [
        (n, *measured(t).values(), not get_violated_rules(t), "theirs")
        for n, t in EDGE_CASE_ROWS
    ]
    assert_rows_equal(result_df.select("doc_id", *MEASURES, "kept", "score"), expected)
    assert apply_rules(documents(spark, [])).isEmpty()


# Synthetic texts that each violate one rule. The text keyed by None passes all rules.
TEXTS_BY_REJECTION_REASON = {
    None: generate_prose(3, 50),
    "too_short": generate_prose(3, 49),
    "repetitive": " ".join(
        split_words(generate_prose(4, 26)) * 2 + split_words(generate_prose(5, 51))
    ),
    "repeated_lines": " ".join(split_words(generate_prose(6, 90))) + "\nHome" * 4,
    "many_symbols": generate_prose(7, 100) + "#" * 11,
    "shouting": generate_prose(8, 100).upper(),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "tiny_words": " ".join(chr(0x4E00 + i) for i in range(100)),
    "huge_words": generate_prose(9, 100) + "a" * 1000,
}


@pytest.mark.parametrize("seed", range(5))
def test_each_rule_rejects_its_violation_in_any_order(seed):
    cascade = random.Random(seed).sample(RULES, len(RULES))
    passed, rejected_by = run_cascade(
        Texts.of(pa.array(TEXTS_BY_REJECTION_REASON.values())), cascade
    )
    assert list(zip(passed, rejected_by)) == [
        (name is None, name) for name in TEXTS_BY_REJECTION_REASON
    ]


def test_later_scans_skip_rejected_texts():
    batch_sizes = []

    def track_batch_sizes(scan):
        return replace(
            scan, run=lambda texts: batch_sizes.append(len(texts)) or scan.run(texts)
        )

    cascade = [
        RULES_BY_NAME[name]
        for name in ("too_short", "huge_words", "many_symbols", "repetitive")
    ]
    with patch.object(
        quality_rules, "SCANS", [track_batch_sizes(scan) for scan in SCANS]
    ):
        run_cascade(Texts.of(pa.array(TEXTS_BY_REJECTION_REASON.values())), cascade)
    assert batch_sizes == [9, 7, 6]


def test_orders_rules_by_marginal_rejections_per_marginal_cost():
    rules = [
        RULES_BY_NAME[name]
        for name in ("repetitive", "repeated_lines", "shouting", "too_short")
    ]
    outcomes = {
        frozenset({"repetitive"}): 30,
        frozenset({"repeated_lines", "too_short"}): 20,
        frozenset({"shouting"}): 10,
    }
    profile = RuleProfile(dict(zip(SCANS, (1, 1, 2, 2, 10))), outcomes)

    def get_rule_order(report):
        return [rule.name for rule in order_rules(rules, profile, report)]

    assert get_rule_order([]) == [
        "too_short",
        "shouting",
        "repetitive",
        "repeated_lines",
    ]
    assert get_rule_order(["n_repeat_words"]) == [
        "repetitive",
        "too_short",
        "shouting",
        "repeated_lines",
    ]


def test_profile_counts_violation_combinations(spark):
    texts = [*TEXTS_BY_REJECTION_REASON.values(), "TOO SHORT AND LOUD", None]
    profile = quality_rules.profile_rules(documents(spark, texts), RULES)
    assert profile.outcomes == Counter(
        frozenset(get_violated_rules(text)) for text in texts
    )
    assert set(profile.seconds) == set(SCANS)
