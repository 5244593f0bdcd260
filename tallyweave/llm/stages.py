"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data folder containing `labels` and `benchmark`.
All but the last preserve their input columns, regardless of column names. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    expr,
    isnull,
    length,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from tallyweave.llm.decontamination import LeakSearchConfig
from tallyweave.llm.packing import pack_documents
from tallyweave.llm.pii import PersonalDataModel
from tallyweave.llm.pii_examples import generate_synthetic_examples
from tallyweave.llm.quality import QualityGate
from tallyweave.llm.simhash import group_near_duplicates
from tallyweave.llm.vocabularies import read_vocabulary
from tallyweave.plans.joins import LookupTable
from tallyweave.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the base rules and the thresholds calibrated for their language.

    Null and empty texts are dropped. Every row is evaluated on its full text, even if its id is null or duplicated.
    """
    quality_gate = QualityGate.calibrate(docs, read_table(spark, folder, "labels"))
    return _restore_columns(
        quality_gate.assess(_stash_columns(docs, "text", "lang")).where("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the smallest id (nulls last).

    Ties between different texts are broken by hash. Among rows with the same id and text, an arbitrary one is kept.
    Null texts and texts without words form one cluster.
    """
    row_key = unhex(
        sha2(concat_ws(":", expr("coalesce(string(doc_id), '')"), "text"), 256)
    )
    keyed_docs = _stash_columns(docs, "doc_id", "text").withColumn("row_key", row_key)
    groups = group_near_duplicates(
        keyed_docs, SHINGLE_WORDS, MAX_BIT_DISTANCE, carry=["row_key"]
    )
    canonical = groups.groupBy("component").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "row_key")).alias("first")
    )
    distinct_docs = keyed_docs.dropDuplicates(["row_key"])
    return _restore_columns(
        distinct_docs.join(canonical.select("first.row_key"), "row_key", "semi"), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop every row whose text contains a benchmark item. Ids are ignored, and null and empty texts are kept."""
    keyed_docs = _stash_columns(docs, "text").withColumn(
        "digest", unhex(sha2("text", 256))
    )
    leaks = LeakSearchConfig().find(
        keyed_docs, read_table(spark, folder, "benchmark"), carry=["digest"]
    )
    return _restore_columns(
        LookupTable(leaks.select("digest").distinct(), ["digest"]).join(
            keyed_docs, "anti"
        ),
        docs,
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` for redacted rows. All rows are kept, and nulls stay null."""
    redacted = PersonalDataModel.fit(generate_synthetic_examples(docs)).redact(
        _stash_columns(docs, "text")
    )
    aliases = dict(zip(docs.columns, _places(docs), strict=True))
    updates = {aliases["text"]: col("text")}
    if "n_chars" in aliases:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        updates[aliases["n_chars"]] = when(size("spans") > 0, new_length).otherwise(
            col(aliases["n_chars"])
        )
    return _restore_columns(redacted.withColumns(updates), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each segment's ids and position; see `pack_documents`."""
    segments = pack_documents(
        docs, read_vocabulary(PACKING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _stash_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Alias all columns by position to avoid collisions with operator columns, and append `required_cols` by name."""
    return docs.select("*", *required_cols).toDF(*_places(docs), *required_cols)


def _restore_columns(stashed: DataFrame, docs: DataFrame) -> DataFrame:
    return stashed.select(*_places(docs)).toDF(*docs.columns)


def _places(docs: DataFrame) -> list[str]:
    return [f"_column_{index}" for index in range(len(docs.columns))]
