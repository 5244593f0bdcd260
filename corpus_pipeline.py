"""Convert raw documents into packed training sequences, materializing each stage's output as Parquet."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyweave.llm import stages
from tallyweave.llm.packing import assemble_sequences
from tallyweave.plans.workspace import generate_folder_path
from tallyweave.session import build_session
from tallyweave.sources.tables import read_table, write_table

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("pii_redaction", stages.redact_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed segments, stored in the shared workspace."""
    staging_dir = generate_folder_path(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{staging_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the padded sequences as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_folder",
        help="holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_folder", help="a new folder for the sequences")
    args = parser.parse_args()
    segments = run(build_session("corpus_pipeline"), args.data_folder)
    assemble_sequences(segments, stages.END_ID, stages.SEQUENCE_TOKENS).write.parquet(
        args.output_folder
    )


if __name__ == "__main__":
    main()
