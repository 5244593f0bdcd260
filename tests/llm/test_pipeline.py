import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyweave.llm import stages
from tallyweave.llm.vocabularies import read_vocabulary
from tallyweave.plans.batches import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

ROWS = make_edge_case_rows()
BENCHMARK_ITEM = " ".join(generate_text(3, 90, "ru").split()[10:40])
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 80) for doc_id in range(100, 300)}
LOW_QUALITY_TEXTS = {
    doc_id: generate_text(doc_id, 80).replace(" ", "### ") for doc_id in range(300, 340)
}

# The email address is synthetic test data.
INJECTED_TEXTS = {
    400: generate_text(400, 3000),
    401: generate_text(400, 3000) + " more",
    402: CLEAN_TEXTS[100],
    403: f"{generate_text(403, 50)} {BENCHMARK_ITEM} {generate_text(404, 50)}",
    404: f"{generate_text(405, 200)} jo@example.org",
    405: "too short",
}

RETAINED_IDS_BY_STAGE = {
    stages.drop_low_quality: [0, 1, 2, 3, 4, 9, 10],
    stages.drop_near_duplicates: [0, 2, 3, 4, 6, 9, 10, 11, 12],
    stages.drop_contaminated: [0, 1, 2, *range(4, 13)],
    stages.redact_personal_data: list(range(13)),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en")
        for doc_id, text in (CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).items()
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS
        if doc_id % 10
    ]
    make_documents(spark, rows).selectExpr(
        "*", "length(text) AS n_chars"
    ).write.parquet(f"{path}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id long, quality long").coalesce(
        1
    ).write.parquet(f"{path}/labels.parquet")
    create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize("stage", RETAINED_IDS_BY_STAGE)
def test_stages_handle_edge_case_rows_and_preserve_conflicting_columns(
    spark, folder, stage
):
    docs = with_conflicting_columns(make_documents(spark, ROWS))
    result_df = stage(spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(
        result_df,
        [
            (*ROWS[i], *([(name, 1)] for name in CONFLICTING_COLUMN_NAMES))
            for i in RETAINED_IDS_BY_STAGE[stage]
        ],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_table_returns_no_rows(spark, folder, name, stage):
    assert (
        stage(
            spark, with_conflicting_columns(make_documents(spark, [])), folder
        ).collect()
        == []
    )


def test_pipeline_packs_exactly_the_clean_redacted_documents(spark, folder):
    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_buffer(read_vocabulary(stages.PACKING_TOKENIZER))
    expected = CLEAN_TEXTS | {
        400: INJECTED_TEXTS[400],
        404: f"{generate_text(405, 200)} [EMAIL]",
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in token_ids_by_doc.items()
    } == expected
