"""Per-stage and end-to-end tests for the corpus pipeline."""

import corpus_pipeline
from starmill.runtime import write_scratch
from tests.llm.support import (
    documents,
    apply_random_edits,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    pack_token_ids,
    compute_expected_text_metrics,
    generate_text,
)
from tests.support import assert_same_rows, to_tuples


def test_each_stage_processes_previous_stage_output(spark):
    text = generate_text(20, 300)
    passage = generate_text(21, 60)
    prefix = generate_text(22, 200)
    cases = {
        "junk": (10, text.upper()),
        "original": (11, f"{text}\n{passage}"),
        "copy": (12, f"{text}\n{passage}"),
        "near copy": (13, f"{apply_random_edits(text, 0, 3)}\n{passage}"),
        "quoting": (14, f"{prefix}:{passage}"),
        "only a quote": (15, passage),
    }
    valid_rows = [
        row
        for row in make_edge_case_rows()
        if compute_expected_text_metrics(row[1])[0] >= 10
    ]
    after_quality_filter = valid_rows + [
        row for name, row in cases.items() if name != "junk"
    ]
    after_near_dedup = [
        *dict.fromkeys(valid_rows),
        cases["original"],
        cases["quoting"],
        cases["only a quote"],
    ]
    after_substring_dedup = [
        *dict.fromkeys(valid_rows),
        cases["original"],
        (14, f"{prefix}:"),
    ]

    docs_df = documents(spark, make_edge_case_rows() + list(cases.values()))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filters,
        [after_quality_filter, after_near_dedup, after_substring_dedup],
        strict=True,
    ):
        docs_df, input_df = write_scratch(stage(spark, docs_df, "")), docs_df
        assert docs_df.dtypes == input_df.dtypes
        assert_same_rows(docs_df, documents(spark, expected))

    encoded = encode_with_reference_tokenizer(
        "word_bpe_49k.json", [text for _, text in after_substring_dedup]
    )
    expected_chunks = [
        (pack_token_ids(ids[start : start + 2048]),)
        for ids in encoded
        for start in range(0, len(ids), 2048)
    ]
    assert_same_rows(pack(spark, docs_df, "").select("ids"), expected_chunks)


def test_pipeline_result_survives_loss_of_all_shuffle_output(
    spark, small_dir, reported
):
    result = corpus_pipeline.run(spark, small_dir)
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    n_filtered, n_near_deduped, n_substring_deduped, _ = (
        reported(name)["rows"] for name, _ in corpus_pipeline.STAGES
    )
    assert (
        spark.read.parquet(f"{small_dir}/documents.parquet").count()
        > n_filtered
        > n_near_deduped
        >= n_substring_deduped
    )
    assert result.select("doc_id").distinct().count() == n_substring_deduped


def test_empty_input_returns_no_chunks(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
