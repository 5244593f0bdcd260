"""Predefined queries that apply each operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    crc32,
    equal_null,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
)

from tallyweave.llm.chat_template import ChatTemplate
from tallyweave.llm.decontamination import LeakSearchConfig
from tallyweave.llm.language import LanguageFilter
from tallyweave.llm.main_text import extract_main_text
from tallyweave.llm.pii import PersonalDataModel, format_spans
from tallyweave.llm.pii_candidates import STRICT_PATTERNS
from tallyweave.llm.pii_examples import generate_synthetic_examples
from tallyweave.llm.quality import QualityGate
from tallyweave.llm.reply_trees import select_top_branches, turns_to_messages
from tallyweave.llm.simhash import group_near_duplicates
from tallyweave.llm.stages import MAX_BIT_DISTANCE, SHINGLE_WORDS, pack_sequences
from tallyweave.llm.suffix_dedup import remove_duplicate_substrings
from tallyweave.llm.token_counts import count_prefixes, tokens_in
from tallyweave.llm.vocabularies import read_vocabulary
from tallyweave.plans.generators import with_column_once
from tallyweave.plans.joins import LookupTable
from tallyweave.sources.tables import read_table, repartition_small_scan

COUNTING_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
REPEAT_BYTES = 400


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language with a model trained on 75% of the documents; `held_out` flags the rest."""
    held_out = equal_null(crc32(col("doc_id").cast("string")) % 4, lit(2))
    docs = _read_documents(spark, data_dir).withColumn("held_out", held_out)
    return LanguageFilter.learn(docs.where("NOT held_out")).identify(
        docs, carry=["doc_id", "held_out"]
    )


def detect_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and best match. Duplicate IDs share a result."""
    leaks = LeakSearchConfig().find(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match = F.max(struct("overlap", "item_id")).alias("best")
    leaks_by_doc = LookupTable(
        leaks.groupBy("doc_id").agg(
            count_distinct("item_id").alias("n_items"), best_match
        ),
        ["doc_id"],
    )
    return leaks_by_doc.join(
        read_table(spark, data_dir, "documents").select("doc_id"), "left"
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(best.overlap, 0) AS overlap",
        "best.item_id",
    )


def extract_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    articles = extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"), "page_id")
    )
    return articles.withColumn("n_chars", length("text").cast("long"))


def summarize_removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a hash of the remainder."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def summarize_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences and a checksum of its token IDs."""
    return pack_sequences(spark, _read_documents(spark, data_dir), data_dir).drop("ids")


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the cutoffs calibrated for its language."""
    docs = read_table(spark, data_dir, "documents")
    assessed = QualityGate.calibrate(
        docs, read_table(spark, data_dir, "labels")
    ).assess(docs)
    count_columns = [
        f"counts.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    return assessed.select("doc_id", *count_columns, "base_failed", "kept", "guarantee")


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and the smallest ID in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of four.
    """
    groups = group_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds 4,096 tokens."""
    docs = _read_documents(spark, data_dir).withColumn(
        "n_bytes", coalesce(octet_length("text"), lit(0)).cast("long")
    )
    prefix_counts = count_prefixes(
        docs, read_vocabulary(COUNTING_MODEL), carry=["doc_id", "n_bytes"]
    )
    num_tokens = tokens_in(col("prefix_tokens"))
    return prefix_counts.select(
        "doc_id",
        "n_bytes",
        num_tokens.alias("n_tokens"),
        (num_tokens > TOKEN_LIMIT).alias("over_limit"),
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations, then compute counts and hashes from the parsed text and its loss mask."""
    template = ChatTemplate()
    text = col("chat.text")
    chats = with_column_once(
        select_top_branches(turns_to_messages(turns)),
        "chat",
        template.format(col("turns")),
    )
    parsed = chats.select(
        col("tree_id").alias("conv_id"),
        template.parse(text).alias("turns"),
        template.trained_text(text, col("chat.loss_spans")).alias("trained"),
        length(text).cast("long").alias("formatted_chars"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(concat_ws('', transform(turns, t -> concat(t.role, '\n', t.text, '\n'))), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def detect_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a hash of its validated `STRICT_PATTERNS` matches."""
    docs = read_table(spark, data_dir, "documents")
    return (
        PersonalDataModel.fit(generate_synthetic_examples(docs))
        .find(docs)
        .select(
            "doc_id",
            *(
                expr(
                    f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
                )
                for kind in STRICT_PATTERNS
            ),
            sha2(format_spans(col("spans"), tuple(STRICT_PATTERNS)), 256).alias(
                "base_sha256"
            ),
            format_spans(col("spans")).alias("spans"),
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")
