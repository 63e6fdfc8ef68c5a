import time

import numpy as np
import pytest

from cellmeter.llm.quality import (
    QUALITY_RULES,
    Document,
    QualityRule,
    find_cheapest_order,
    drop_low_quality,
    judge_quality,
    order_rules,
    evaluate_rules,
)
from tests.compare import values
from tests.llm.corpora import column, make_corpus, random_text

CLEAN_TEXT = random_text(60, 0)

# Synthetic low-quality texts, each keyed by the only rule that rejects it.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(19, 0),
    "repeated_passages": f"{CLEAN_TEXT} {random_text(11, 0)}",
    "symbols": CLEAN_TEXT.replace(" ", "# ", 7),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(str(7919 * n) for n in range(60)),
    "word_length": " ".join(word * 3 for word in CLEAN_TEXT.split()),
    "repeated_lines": CLEAN_TEXT + "\nmenu" * 5,
    "abusive": f"{CLEAN_TEXT} you stupid Idiot!",
}


@pytest.mark.parametrize("name", [rule.name for rule in QUALITY_RULES])
def test_low_quality_text_triggers_only_the_expected_rule(name):
    assert [
        rule.name
        for rule in QUALITY_RULES
        if rule.rejects(Document(LOW_QUALITY_TEXTS[name].encode()))
    ] == [name]


def test_keeps_clean_texts_and_reports_rejection_reasons():
    borderline = [
        CLEAN_TEXT,
        random_text(20, 1),
        f"{CLEAN_TEXT} a clown",
        f"{random_text(85, 2)} {random_text(15, 2)}",
    ]
    docs = make_corpus([*borderline, *LOW_QUALITY_TEXTS.values(), None, " \n"])
    assert column(judge_quality(docs), "rejected_by") == [None] * 4 + [
        *LOW_QUALITY_TEXTS,
        "too_short",
        "too_short",
    ]
    assert column(drop_low_quality(docs), "text") == borderline


def test_text_metrics_match_hand_computed_values():
    text = (
        "a b c d e f g h i\n\n \né#🙂 a\xa0b <>\na b c d e f g h\né#🙂 a\xa0b <>\n \n"
    )
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert values(
        judge_quality(make_corpus([text, None]), report=metrics), *metrics
    ) == [(0,) * 5, (23, 33, 6, 1, 16)]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rejections = np.array(
        [[1, 1, 0, 0], [1, 1, 0, 0], [1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0]], bool
    )
    assert find_cheapest_order(np.tile([2.0, 1.0, 9.0, 0.5], (5, 1)), rejections) == [
        1,
        2,
        3,
        0,
    ]


def test_profiling_orders_slow_rule_last():
    slow_rule = QualityRule("slow", lambda doc: time.sleep(0.01) or doc.n_words < 30)
    quick_rule = QualityRule("quick", lambda doc: doc.n_words < 20)
    docs = make_corpus([random_text(i % 40, i) for i in range(400)])
    assert order_rules(docs, [slow_rule, quick_rule], sample_size=40) == [
        quick_rule,
        slow_rule,
    ]


def test_rule_evaluation_short_circuits_on_first_rejection():
    rules = [
        QualityRule("empty", lambda doc: not doc.n_words),
        QualityRule("fails if empty", lambda doc: 1 / doc.n_words > 1),
    ]
    evaluated_docs = make_corpus(["", "word"]).withColumn(
        "reason", evaluate_rules(rules)["rejected_by"]
    )
    assert column(evaluated_docs, "reason") == ["empty", None]
