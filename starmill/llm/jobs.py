"""Jobs that run the operators on the tables in a data directory. Each job returns one auditable row per input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    flatten,
    greatest,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from starmill.llm.bpe import BytePairCodec
from starmill.llm.chat import format_chats, parse_turns, extract_trained_text
from starmill.llm.jaccard import JaccardJoin
from starmill.llm.licenses import scan_licenses, train_license_model
from starmill.llm.packing import pack_documents
from starmill.llm.quality import (
    RuleCascade,
    base_rules,
    standard_rules,
    compute_text_metrics,
)
from starmill.llm.repeats import remove_duplicate_spans
from starmill.llm.tables import read_corpus_table
from starmill.llm.token_store import TokenStore
from starmill.llm.tokens import get_tokenizer_path
from starmill.llm.warc import WebArchive
from starmill.operators.frames import compute_once, ensure_parallelism
from starmill.runtime import make_scratch_path


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return digests of each one's turns and loss-span text.

    SHA-256 can't be combined from partial results, so all segments of a conversation are formatted in the same task.
    """
    segments = format_chats(turns.repartition("conv_id")).select(
        "conv_id",
        struct(
            col("segment").isNull(),
            "segment",
            parse_turns(col("text")).alias("turns"),
            extract_trained_text(col("text"), col("loss_spans")).alias("trained"),
        ).alias("read"),
        length("text").alias("length"),
    )
    chats = segments.groupBy("conv_id").agg(
        sort_array(collect_list("read")).alias("read"),
        F.sum("length").alias("formatted_chars"),
    )
    turns = flatten("read.turns")
    loss_text = array_join("read.trained", "")
    lines = transform(
        turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return chats.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Store token ids as wavelet matrices, then read back each document's start offset, token count and checksum."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    store = TokenStore.write(
        _read_documents(spark, data_dir),
        folder or make_scratch_path(spark, "tokens"),
        tokenizer_path,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, similarity: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents into connected components, each identified by its minimum document id."""
    return JaccardJoin(shingle_words, similarity).components(
        _read_documents(spark, data_dir)
    )


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive the pages with deduplicated payloads, then read back each record's type, size and digest."""
    archive = WebArchive.write(
        read_corpus_table(spark, data_dir, "pages"),
        folder or make_scratch_path(spark, "archive"),
    )
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passage_report(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Remove spans that also occur in an earlier document, and report how much was removed from each document."""
    return remove_duplicate_spans(
        _read_documents(spark, data_dir), min_bytes
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def pack_with_word_tokenizer(
    docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `pack_documents` with the word-level vocabulary."""
    pieces = pack_documents(
        docs, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), capacity
    )
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def sequence_packing_plan(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the documents into training sequences, and return the sequence and offset assigned to each piece."""
    return pack_with_word_tokenizer(
        _read_documents(spark, data_dir), capacity, tokenizer_dir
    ).drop("ids")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics, whether it fails a base rule, and whether it passes the cascade."""
    metrics = compute_text_metrics()
    report_cols = {
        name: col(name)
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    }
    docs = ensure_parallelism(_read_documents(spark, data_dir))

    def with_metrics(df: DataFrame) -> DataFrame:
        return compute_once(df, **{name: metrics[name] for name in report_cols})

    cascade = RuleCascade.fit(
        docs, standard_rules(metrics | report_cols), prepare=with_metrics
    )
    return with_metrics(docs).select(
        "doc_id",
        *report_cols,
        greatest(*base_rules(report_cols).values()).alias("base_failed"),
        cascade.rejected_by().isNull().alias("kept"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode the documents with the multilingual BPE ranks, and return digests of both results."""
    codec = BytePairCodec(
        spark, get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return codec.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_report(
    spark: SparkSession, data_dir: str, sample_paragraphs: int = 2_000
) -> DataFrame:
    """Detect the license family each document declares, and return it with the supporting paragraphs."""
    docs = _read_documents(spark, data_dir)
    return scan_licenses(docs, train_license_model(docs, sample_paragraphs)).select(
        "doc_id", "license", "findings"
    )
