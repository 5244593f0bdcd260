"""Small synthetic corpora shared by the operator tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tallyweave.plans.batches import create_small_dataframe
from tests.compare import data_folder

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "en": "th er in an on re ing ed st ea wh ly".split(),
    "de": "sch ung ein ver ge keit ü ß ch ä tz".split(),
    "ru": "по на ст ов ен ра ко ль ни ый".split(),
}

# Names the operators use for their output and internal columns.
CONFLICTING_COLUMN_NAMES = (
    "_text _stratum _tested _column_0 _features _proposals _leaks component component_id content counts digest "
    "fingerprint guarantee item_id kept lang_pred length prefix_tokens rank removed row row_key score spans start task"
).split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate random pseudo-words with occasional punctuation and line breaks."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        parts += rng.choices(SYLLABLES[language], k=rng.randint(1, 4))
        parts += rng.choices([" ", ", ", ".\n"], [20, 2, 1])
    return "".join(parts).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, duplicates and an ID conflict."""
    return [
        (1, generate_text(1, 120), "en"),
        (1, generate_text(1, 120), "en"),
        (2, generate_text(2, 150, "de"), "de"),
        (2, generate_text(3, 90, "ru"), "ru"),
        (None, generate_text(4, 100), "en"),
        (None, None, None),
        (3, None, "en"),
        (4, "", "de"),
        (5, " \t\r\n ", None),
        (6, generate_text(5, 80), None),
        (7, generate_text(6, 40_000), "en"),
        (8, "x" * 30_000, "en"),
        (-9, "\ufeff😀 İstanbul\x00 ▁ 漢字 </s> <|endoftext|>  end ", "en"),
    ]


def make_documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 2
) -> DataFrame:
    """Create a documents DataFrame from row tuples."""
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(num_partitions)


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None], num_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame of English documents, using each text's index as its `doc_id`."""
    return make_documents(
        spark,
        [(doc_id, text, "en") for doc_id, text in enumerate(texts)],
        num_partitions,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name not already present, typed as a map because maps are not comparable."""
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in extra_columns}
    )


def load_table_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Load a generated test table as a list of dicts."""
    return pq.read_table(f"{data_folder(scale)}/{table_name}.parquet").to_pylist()
