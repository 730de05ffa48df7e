"""Text quality filters in pure Spark SQL, run as a rule cascade that short-circuits on the first rejection.

Rule order affects the cost of evaluating a document, but never whether it is kept. The order is chosen by profiling
each rule's runtime and rejection rate on a sample.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    inline,
    java_method,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmill.llm.expressions import let
from starmill.llm.tasks import text_or_empty
from starmill.operators.frames import union_all
from starmill.runtime import materialize, log_metrics

_WHITESPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 5


def compute_text_metrics(text: Column | str = "text") -> dict[str, Column]:
    """Return metric columns for the full text, keyed by name. Words are split on ASCII whitespace; null text has none.

    * `n_words` and `word_chars`: number of words and total code points in them;
    * `n_symbols`: number of characters in `#*$%&|<>`;
    * `n_letters` and `n_capitals`: number of letters and uppercase letters, in any script;
    * `n_lines` and `n_dup_lines`: number of non-blank lines, and how many of them duplicate an earlier line;
    * `n_repeat_words`: number of words covered by a repeated five-word window, including its first occurrence.
    """
    text = text_or_empty(text)
    words = regexp_extract_all(text, lit(f"[^{_WHITESPACE}]+"), 0)
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(_WHITESPACE)) != ""
    )

    def count_chars(char_class: str) -> Column:
        return F.length(regexp_replace(text, f"[^{char_class}]+", ""))

    metrics = {
        "n_words": size(words),
        "word_chars": F.length(text) - count_chars(_WHITESPACE),
        "n_symbols": count_chars(_SYMBOLS),
        "n_letters": F.length(text)
        - F.length(regexp_replace(text, r"[\p{L}\p{M}]+", "")),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_lines": size(lines),
        "n_dup_lines": let(
            lines,
            lambda line_array: size(line_array) - size(array_distinct(line_array)),
        ),
        "n_repeat_words": let(words, _count_words_in_repeated_windows),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def base_rules(metrics: Mapping[str, Column]) -> dict[str, Column]:
    """Return rules over `compute_text_metrics` output that reject text too short or too repetitive to be prose."""
    return {
        "too_few_words": metrics["n_words"] < 10,
        "repeated_phrases": 100 * metrics["n_repeat_words"] > 20 * metrics["n_words"],
    }


def standard_rules(metrics: Mapping[str, Column]) -> dict[str, Column]:
    """Return `base_rules` plus language-agnostic rules that reject markup, tables, all-caps text and boilerplate."""
    return base_rules(metrics) | {
        "many_symbols": 100 * metrics["n_symbols"] > 25 * metrics["n_words"],
        "few_letters": 100 * metrics["n_letters"] < 50 * metrics["word_chars"],
        "mostly_capitals": 100 * metrics["n_capitals"] > 50 * metrics["n_letters"],
        "repeated_lines": 100 * metrics["n_dup_lines"] > 50 * metrics["n_lines"],
    }


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime per sampled row and its rejection rate among the rows that reach it in the cascade."""

    name: str
    nanoseconds: float
    rejection: float


@dataclass(frozen=True)
class RuleCascade:
    """Named rejection rules and their evaluation order."""

    rules: Mapping[str, Column]
    order: Sequence[RuleEstimate]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: Mapping[str, Column],
        sample_rows: int = 1_000,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> RuleCascade:
        """Profile each rule on at most `sample_rows` rows, sampled by `doc_id` hash, and choose the evaluation order.

        `prepare` adds any rule input columns that are always computed, whether or not a rule needs them.
        """
        sample_modulus = max(docs.count() // sample_rows, 1)
        prepared = prepare(
            docs.where(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0).limit(
                sample_rows
            )
        )
        sample = materialize(prepared)
        rule_stats = (
            union_all(_profile_rule(sample, name, rule) for name, rule in rules.items())
            .groupBy("name")
            .agg(
                avg("nanoseconds"),
                collect_set(when(col("fired"), col("row"))),
                count("*"),
            )
        )
        rows = rule_stats.collect()
        costs = dict.fromkeys(rules, 1.0) | {
            name: max(cost, 1.0) for name, cost, _, _ in rows
        }
        rejected = {name: set(row_ids) for name, _, row_ids, _ in rows}
        order = order_rules(costs, rejected, rows[0][-1] if rows else 0)
        log_metrics("quality_cascade", order=[asdict(estimate) for estimate in order])
        return cls(rules, order)

    def rejected_by(self) -> Column:
        """Return the first matching rule's name, or null. Later rules are skipped; null conditions don't match."""
        rejection_reasons = (
            when(self.rules[rule.name], rule.name) for rule in self.order
        )
        return coalesce(*rejection_reasons, lit(None).cast("string"))


def order_rules(
    costs: Mapping[str, float], rejected: Mapping[str, set], n_rows: int
) -> list[RuleEstimate]:
    """Greedily order rules by rejections per unit cost, counting only rows not rejected by an earlier rule."""
    order, already_rejected, remaining = [], set(), dict(costs)
    while remaining:
        new_rejections = {
            name: len(rejected.get(name, set()) - already_rejected)
            for name in remaining
        }
        name = max(
            remaining,
            key=lambda rule: (new_rejections[rule] / remaining[rule], -remaining[rule]),
        )
        order.append(
            RuleEstimate(
                name,
                remaining.pop(name),
                new_rejections[name] / max(n_rows - len(already_rejected), 1),
            )
        )
        already_rejected |= rejected.get(name, set())
    return order


def filter_by_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, sample_rows: int = 1_000
) -> DataFrame:
    """Return the rows of `docs` that no rule rejects. Defaults to `standard_rules` on the `text` column.

    Each row is evaluated independently on its full text and retains all its columns, so duplicate rows get the same
    result and null or duplicate ids have no effect. Null or empty text is rejected by `too_few_words`. Empty input
    returns an empty DataFrame.
    """
    rules = standard_rules(compute_text_metrics()) if rules is None else rules
    return docs.where(RuleCascade.fit(docs, rules, sample_rows).rejected_by().isNull())


def _profile_rule(sample: DataFrame, name: str, rule: Column) -> DataFrame:
    """Evaluate `rule` on each sampled row, returning the result and the elapsed time measured on the executor."""
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
    # Reading the clock is nondeterministic, so Spark won't move expressions across these projections.
    temp_col = "_" * max(map(len, sample.columns)) + "trial"
    with_start_time = sample.withColumn(
        temp_col,
        struct(monotonically_increasing_id().alias("row"), nano_time.alias("at")),
    )
    evaluated = with_start_time.select(
        col(temp_col).alias("trial"), inline(array(struct(rule.alias("fired"))))
    )
    elapsed = nano_time - col("trial.at")
    return evaluated.select(
        lit(name).alias("name"), "trial.row", "fired", elapsed.alias("nanoseconds")
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Most texts have no duplicate window hashes, so window strings are built and sorted only for those that do.
    """

    def hash_window(word: Column, idx: Column) -> Column:
        return xxhash64(
            word, *(get(words, idx + offset) for offset in range(1, _WINDOW_WORDS))
        )

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, _WINDOW_WORDS)).alias("window"),
            start.alias("at"),
        )

    n_distinct_hashes = size(array_distinct(transform(words, hash_window)))
    may_repeat = (size(words) > _WINDOW_WORDS) & (n_distinct_hashes < size(words))
    sorted_windows = sort_array(
        transform(sequence(lit(1), size(words) - (_WINDOW_WORDS - 1)), build_window)
    )
    return when(
        may_repeat, let(let(sorted_windows, _find_repeated_starts), _union_length)
    ).otherwise(0)


def _find_repeated_starts(ordered: Column) -> Column:
    def has_adjacent_duplicate(entry: Column, idx: Column) -> Column:
        prev_entry = get(ordered, idx - 1)
        next_entry = get(ordered, idx + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return sort_array(F.filter(ordered, has_adjacent_duplicate)["at"])


def _union_length(starts: Column) -> Column:
    """Count the words covered by windows at ascending `starts`, clipping each window at the start of the next."""
    lengths = transform(
        starts,
        lambda start, idx: least(get(starts, idx + 1) - start, lit(_WINDOW_WORDS)),
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
