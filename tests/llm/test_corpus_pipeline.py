import pytest

from corpus_pipeline import STAGES, run
from stageflow.sources.storage import materialize
from tests.llm.corpus import (
    create_documents_df,
    make_toxic_text,
    make_corrupted_text,
    make_edge_case_documents,
    prose,
    create_df_with_colliding_columns,
)
from tests.support.tables import collect_sorted_rows

BENCHMARK_ITEM = prose(7777, 30)
CLEAN_DOCUMENTS = {doc_id: prose(doc_id, 60 + doc_id) for doc_id in range(240)}
# The documents each filter must remove, in pipeline order.
UNWANTED_DOCUMENTS = (
    {doc_id: make_toxic_text(doc_id) for doc_id in range(300, 340)},
    {doc_id: make_corrupted_text(doc_id) for doc_id in range(400, 440)},
    {
        500: CLEAN_DOCUMENTS[7],
        501: CLEAN_DOCUMENTS[7].replace(" ", "\n", 3),
        502: CLEAN_DOCUMENTS[200].lower(),
    },
    {600: f"{prose(600)} {BENCHMARK_ITEM} {prose(601, 40)}"},
)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("planted")
    rows = [
        row for group in (CLEAN_DOCUMENTS, *UNWANTED_DOCUMENTS) for row in group.items()
    ]
    labels = [
        (
            doc_id,
            int(doc_id not in UNWANTED_DOCUMENTS[1]),
            int(doc_id in UNWANTED_DOCUMENTS[0]),
        )
        for doc_id, _ in rows
    ]
    create_documents_df(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    create_df_with_colliding_columns(
        spark, "doc_id long, quality int, toxic int", labels
    ).write.parquet(f"{input_dir}/labels.parquet")
    create_df_with_colliding_columns(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_filter_removes_only_its_target_documents(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    for (name, stage), unwanted in zip(STAGES, UNWANTED_DOCUMENTS, strict=False):
        filtered = materialize(stage(spark, docs, planted_dir))
        assert filtered.columns == docs.columns
        assert collect_sorted_rows(filtered) == [
            row for row in collect_sorted_rows(docs) if row[0] not in unwanted
        ], name
        docs = filtered


def test_pipeline_packs_only_clean_documents(spark, planted_dir):
    chunks = run(spark, planted_dir).collect()
    assert sorted(chunk.doc_id for chunk in chunks) == list(CLEAN_DOCUMENTS)
    assert all(
        len(chunk.ids) == 4 * chunk.length and chunk.offset + chunk.length <= 2048
        for chunk in chunks
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_every_stage_handles_edge_cases_and_empty_input(
    spark, planted_dir, name, stage
):
    edge_case_docs = create_documents_df(spark, make_edge_case_documents())
    result = stage(spark, edge_case_docs, planted_dir)
    assert (9007,) in collect_sorted_rows(result, "doc_id")
    assert name == "packing" or set(collect_sorted_rows(result)) <= set(
        collect_sorted_rows(edge_case_docs)
    )
    assert stage(spark, create_documents_df(spark, []), planted_dir).collect() == []
