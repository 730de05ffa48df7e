"""Change data capture (CDC) operators for logs of `change_id`, `op`, `changed_at` and the record's full after-image.

Changes may arrive late, out of order or duplicated. Per record, the change with the greatest `changed_at`,
then `change_id`, takes precedence: the op 'delete' removes the record and any other op upserts it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from starmill.operators.feeds import anti_join, prefilter_matches, semi_join
from starmill.operators.frames import top_n_per_group, union_all
from starmill.operators.slices import Timeline
from starmill.runtime import write_scratch

CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    return col("op") == "delete"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Return each key's latest row by `order`, nulls oldest. Each task keeps one row per key before the shuffle."""
    return top_n_per_group(
        df, keys, [desc(column) for column in order], 1, "_rank"
    ).drop("_rank")


def apply_latest_changes(
    records: DataFrame, latest_changes: DataFrame, key: str
) -> DataFrame:
    """Apply upserts and deletes to `records`. `latest_changes` must contain at most one change per key."""
    return anti_join(records, latest_changes, key).unionByName(
        latest_changes.where(~is_delete()).select(records.columns)
    )


def get_unapplied_changes(
    changes: DataFrame, applied: DataFrame, key: str
) -> DataFrame:
    """Return each record's latest change, unless `applied` already contains that change or a later one."""
    changed_keys = changes.select(key).distinct()
    already_applied = semi_join(applied, changed_keys, key).select(
        key, *CHANGE_ORDER, lit(True).alias("_applied")
    )
    latest_changes = latest_per_key(
        union_all([changes, already_applied]), [key], [*CHANGE_ORDER, "_applied"]
    )
    return latest_changes.where("_applied IS NULL").drop("_applied")


def classify_changes(records: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return each distinct change with its `n_deliveries` and its `effect` on the record's previous state.

    The effect is 'created', 'changed', 'unchanged', 'deleted', 'revived' or 'nothing_to_delete'.
    Records are compared by hash to avoid shuffling their text.
    """
    row_hash = sha2(to_json(struct(*records.columns)), 256)
    grouped_changes = changes.groupBy(
        key,
        "op",
        *CHANGE_ORDER,
        when(~is_delete(), row_hash).otherwise("").alias("_state"),
    )
    initial_states = prefilter_matches(records, changes, [key]).select(
        key, row_hash.alias("_state")
    )
    events = write_scratch(
        union_all(
            [grouped_changes.agg(count("*").alias("n_deliveries")), initial_states]
        )
    )
    transitions = (
        Timeline.of(events, [key], CHANGE_ORDER)
        .with_previous("_before", col("_state"))
        .rows()
    )

    prev_state = col("_before")
    effect = (
        when(
            is_delete(),
            when(prev_state != "", "deleted").otherwise("nothing_to_delete"),
        )
        .when(prev_state.isNull(), "created")
        .when(prev_state == "", "revived")
        .when(prev_state == col("_state"), "unchanged")
        .otherwise("changed")
    )
    return (
        transitions.where("op IS NOT NULL")
        .withColumn("effect", effect)
        .drop("_state", "_before")
    )


def build_scd2_history(
    records: DataFrame, changes: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD type 2 history: every version of `tracked_cols` with its validity period.

    `records` provides the initial versions, with a null `valid_from`. A change that leaves the tracked
    values unchanged opens no version, and a delete only closes one. If a record has several changes with
    the same timestamp, only the last is used.
    """
    values = struct(*tracked_cols)
    deduplicated = latest_per_key(
        changes.select(key, "op", *CHANGE_ORDER, *tracked_cols),
        [key, "changed_at"],
        ["change_id"],
    )
    states = union_all(
        [
            deduplicated.select(
                key,
                col("changed_at").alias("valid_from"),
                when(~is_delete(), values).alias("_values"),
            ),
            records.select(key, values.alias("_values")),
        ]
    )
    record_exists = col("_values").isNotNull()
    periods = (
        Timeline.of(states, [key], ["valid_from"])
        # Wrap in an extra struct so that deletes, whose values are null, are not skipped.
        .with_previous("_before", struct("_values"))
        .where(~col("_values").eqNullSafe(col("_before._values")))
        .with_count_before("_earlier", record_exists)
        .with_next("valid_to", col("valid_from"))
        .rows()
    )
    return periods.where(record_exists).select(
        key,
        (col("_earlier") + 1).cast("int").alias("version"),
        "_values.*",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )
