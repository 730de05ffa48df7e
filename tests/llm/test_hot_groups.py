"""Test that a hot key or duplicate group with a third of the rows is spread across tasks without changing results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from starmill.llm.jaccard import JaccardJoin
from starmill.llm.repeats import remove_duplicate_spans, deduplicate_substrings
from starmill.llm.salting import salted_join
from starmill.llm.shards import Shards
from starmill.llm.token_store import TokenStore
from starmill.llm.tokens import get_tokenizer_path
from starmill.llm.warc import WebArchive
from tests.llm.support import (
    documents,
    apply_random_edits,
    compute_expected_components,
    compute_expected_span_removal,
    generate_text,
)
from tests.support import assert_same_rows, settings

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def unaided(spark):
    """Disable automatic broadcast joins and AQE so that partitioning depends only on the operator under test."""
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        yield


def get_max_partition_share(df: DataFrame, partition_col) -> float:
    sizes = [
        size
        for _, size in df.select(partition_col.alias("place"))
        .groupBy("place")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(spark, unaided, how):
    skewed_df = spark.range(3000).selectExpr(
        "IF(id < 1000, 0, nullif(id, 2000)) AS key", "id"
    )
    lookup_df = spark.range(0, 4000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", spread_by="id", how=how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert get_max_partition_share(joined_df, spark_partition_id()) < 0.2


def test_revisit_records_for_hot_payload_are_written_across_tasks(
    spark, unaided, tmp_path
):
    pages = spark.range(3000).selectExpr(
        "id AS page_id", "'u' || id AS url", "IF(id < 1000, 'hot', id || '') AS html"
    )
    archive = WebArchive.write(pages, str(tmp_path / "archive"))
    assert get_max_partition_share(archive.index(), col("bundle")) < 0.2
    expected = [(page_id, 0 if 0 < page_id < 1000 else None) for page_id in range(3000)]
    assert_same_rows(archive.records().select("page_id", "refers_to"), expected)


def test_exact_and_near_duplicates_are_labelled_across_tasks(spark, unaided):
    rows = [
        (doc_id, f"{generate_text(max(doc_id, 309), 20)} {min(doc_id, 10)}")
        for doc_id in range(900)
    ]
    result = JaccardJoin().components(documents(spark, rows))
    assert get_max_partition_share(result, input_file_name()) < 0.2
    assert_same_rows(
        result.drop("n_shingles"),
        [(doc_id, doc_id * (doc_id >= 310)) for doc_id in range(900)],
    )


def test_documents_with_null_ids_are_encoded_across_tasks(spark, unaided, tmp_path):
    docs = spark.range(3000).selectExpr(
        "IF(id < 1000, NULL, id) AS doc_id", "string(id) AS text"
    )
    store = TokenStore.write(
        docs, str(tmp_path / "store"), get_tokenizer_path("byte_bpe_50k.json")
    )
    max_shard_tokens, total_tokens = (
        store.shards().agg(F.max("n_tokens"), F.sum("n_tokens")).first()
    )
    assert max_shard_tokens / total_tokens < 0.2
    assert [row.doc_id for row in store.documents().orderBy("start").collect()] == [
        None
    ] * 1000 + [*range(1000, 3000)]


@pytest.mark.parametrize("other", ["0", "id"])
def test_rows_with_same_id_and_text_are_distributed_across_shards(spark, other):
    skewed_id_expr = "IF(id < 1000, NULL, id)"
    docs = spark.range(3000).selectExpr(
        f"{skewed_id_expr} AS doc_id",
        f"string({skewed_id_expr}) AS text",
        f"map(1, {other}) AS other",
    )
    shards = Shards.of(docs, shard_bytes=10_000)
    assert shards.rows.groupBy("shard").count().agg(F.max("count")).first()[0] < 300


def test_heavily_duplicated_rows_each_produce_a_result(spark):
    text = generate_text(1, 80)
    rows = (
        [(5, text)] * 40
        + [(None, text)] * 30
        + [(None, None)] * 90
        + [(3, apply_random_edits(text, 0, 1)), (9, generate_text(2, 30))]
    )
    docs = documents(spark, rows)
    assert_same_rows(
        JaccardJoin(shard_bytes=4000).components(docs),
        compute_expected_components(rows, 5, "0.8"),
    )
    assert_same_rows(
        remove_duplicate_spans(docs, shard_bytes=4000),
        compute_expected_span_removal(rows, 50),
    )
    assert_same_rows(
        deduplicate_substrings(docs, shard_bytes=4000), deduplicate_substrings(docs)
    )
