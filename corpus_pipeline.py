"""Turn raw documents into training sequences: quality filtering, near-duplicate removal, substring dedup and packing.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the schema of `docs`. See each operator's docstring for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starmill.llm.jaccard import JaccardJoin
from starmill.llm.jobs import pack_with_word_tokenizer
from starmill.llm.quality import filter_by_quality
from starmill.llm.repeats import deduplicate_substrings
from starmill.llm.tables import read_corpus_table
from starmill.runtime import (
    run_with_metrics,
    log_metrics,
    scratch_tables,
    write_scratch,
)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null or empty text fails the minimum word count."""
    return filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return JaccardJoin(shingle_words=5, similarity=0.8).drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 50 bytes or more from all but their first document. Drop documents left empty."""
    return deduplicate_substrings(docs, min_bytes=50)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence of up to 2,048 tokens."""
    return pack_with_word_tokenizer(docs, capacity=2048)


STAGES = [
    ("quality_rules", drop_junk),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as write_intermediate:
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            writer = (
                write_scratch if stage_number == len(STAGES) else write_intermediate
            )
            docs, metrics = run_with_metrics(
                stage(spark, docs, sf_dir), writer, rows=count("*")
            )
            log_metrics(name, **metrics)
    return docs
