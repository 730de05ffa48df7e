"""Tests for text metrics against a Python reference, and for rule cascade ordering and short-circuiting."""

import random
import re

from pyspark.sql.functions import col

from starmill.llm.jobs import quality_report
from starmill.llm.quality import (
    RuleCascade,
    RuleEstimate,
    filter_by_quality,
    order_rules,
    standard_rules,
    compute_text_metrics,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    compute_expected_text_metrics,
    generate_text,
    read_rows,
    run_expected_sql,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    get_executed_plan,
    to_tuples,
)


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b\n", "\n", "\r", "#\x0b", "\xa0🙂"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
    ]
    rows = make_edge_case_rows() + list(
        enumerate([*random_texts, "a " * 5, "a " * 6, "x " * 50_000])
    )
    metrics = compute_text_metrics()
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result = documents(spark, rows).select(
        "doc_id", *(metrics[name] for name in metric_names)
    )
    assert_same_rows(
        result,
        [(doc_id, *compute_expected_text_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_rejects_only_its_target_and_valid_rows_are_unchanged(spark):
    # Synthetic low-quality texts, keyed by the rule each should trigger.
    bad_texts = {
        "too_few_words": generate_text(0, 9),
        "repeated_phrases": f"{generate_text(1, 20)} {generate_text(1, 20)}",
        "many_symbols": generate_text(2, 40).replace(" ", " | "),
        "few_letters": " ".join(map(str, range(1000, 1040))),
        "mostly_capitals": generate_text(3, 40).upper(),
        "repeated_lines": generate_text(4, 100) + "\nMenu" * 4,
    }
    rules = standard_rules(compute_text_metrics())
    rule_flags_df = documents(spark, list(enumerate(bad_texts.values()))).select(
        *(rules[name] for name in bad_texts)
    )
    assert to_tuples(rule_flags_df) == [
        tuple(name == other for other in bad_texts) for name in bad_texts
    ]

    filtered_df = filter_by_quality(
        documents(spark, make_edge_case_rows() + list(enumerate(bad_texts.values())))
    )
    valid_rows = [
        row
        for row in make_edge_case_rows()
        if compute_expected_text_metrics(row[1])[0] >= 10
    ]
    assert_same_rows(filtered_df, documents(spark, valid_rows))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(filtered_df))


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"thorough": 100, "cheap": 1, "twin": 2, "other": 5, "idle": 1}
    rejected_by_rule = {
        "thorough": set(range(9)),
        "cheap": {0, 1, 2, 3},
        "twin": {0, 1, 2, 3},
        "other": {4},
    }
    ordered_rules = order_rules(costs, rejected_by_rule, n_rows=10)
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "other",
        "thorough",
        "idle",
        "twin",
    ]
    assert [rule.rejection for rule in ordered_rules] == [4 / 10, 1 / 6, 4 / 5, 0, 0]


def test_rule_costs_are_measured_on_sample(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 3000)) for doc_id in range(200)]
    )
    rules = {
        "slow": compute_text_metrics()["n_repeat_words"] + docs_df.doc_id < 100,
        "quick": docs_df.doc_id < 100,
    }
    quick, slow = RuleCascade.fit(docs_df, rules).order
    assert (quick.name, quick.rejection, slow.rejection) == ("quick", 0.5, 0)
    assert slow.nanoseconds > 3 * quick.nanoseconds


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = {"first": col("doc_id") == 0, "second": 1 / col("doc_id") < 1}
    cascade = RuleCascade(rules, [RuleEstimate(name, 1, 0) for name in rules])
    rejection_reasons_df = documents(
        spark, [(0, ""), (1, ""), (2, ""), (None, "")]
    ).select(cascade.rejected_by())
    assert to_tuples(rejection_reasons_df) == [
        ("first",),
        (None,),
        ("second",),
        (None,),
    ]


def test_job_matches_reference_sql_and_labels(spark, medium_dir):
    result = quality_report(spark, medium_dir)
    assert_same_table(result, run_expected_sql(quality_report, medium_dir))
    predictions = dict(to_tuples(result.select("doc_id", "kept")))
    labels = read_rows(medium_dir, "labels", "doc_id", "quality")
    assert sum(predictions[doc_id] == label for doc_id, label in labels) > 0.95 * len(
        labels
    )


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(filter_by_quality(documents(spark, []))) == []
