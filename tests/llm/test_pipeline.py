"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import corpus_pipeline
from tapstar.llm.tables import materialise
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, table

NOTICE = generate_text(50, 12)
ITEM = generate_text(51, 30)
ARTICLE = generate_text(52, 2000)
ROWS = [
    *((doc_id, f"{generate_text(doc_id, 80)}\n{NOTICE}") for doc_id in range(1, 7)),
    (10, "buy " * 50),
    (20, ARTICLE),
    (21, ARTICLE),
    (22, f"{ARTICLE} end"),
    (30, f"{generate_text(30, 40)} {ITEM} {generate_text(31, 40)}"),
    *make_edge_case_documents(),
]


def write_tables(spark, data_dir, rows):
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_takes_effect(spark, output):
    write_tables(spark, output, ROWS)
    docs_df = spark.read.parquet(f"{output}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            materialise(
                stage(spark, stage_outputs[-1] if stage_outputs else docs_df, output)
            ).rows
        )

    clean_ids = {1, 2, 3, 4, 5, 6, 20, 905, 906, 907, None}
    ids_per_stage = [
        {doc_id for (doc_id,) in df.select("doc_id").collect()} for df in stage_outputs
    ]
    assert ids_per_stage == [
        clean_ids | {21, 22, 30},
        clean_ids | {21, 22, 30},
        clean_ids | {30},
        clean_ids,
        clean_ids,
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs[:-1])
    clean_df = stage_outputs[-2]
    assert_same_rows(
        clean_df.where(clean_df.text.contains(NOTICE)).select("doc_id"), [(6,)]
    )
    assert clean_df.where("n_chars != length(text)").isEmpty()
    assert_same_rows(
        clean_df.drop("doc_id", "text", "n_chars").distinct(), [CONFLICTING_COLUMNS]
    )


def test_empty_input(spark, output):
    write_tables(spark, output, [])
    assert corpus_pipeline.run(spark, output).collect() == []
