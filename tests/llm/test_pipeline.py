import pyarrow.parquet as pq

import corpus_pipeline
from stargauge.llm.tables import SCHEMAS
from stargauge.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import arrow_table, assert_rows_equal, collect_rows


def write_table(data_dir, name, rows):
    pq.write_table(arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet")


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    original = random_text(1, 300)
    passage = random_text(2, 60)
    item = random_text(3, 30)
    unique_text = random_text(4, 80)
    write_table(tmp_path, "benchmark", [(1, item), (None, None)])
    clean = [
        (1, f"{original}\n{passage}"),
        (6, random_text(6, 40_000)),
        (None, random_text(7, 70)),
    ]
    rows = [
        *clean,
        clean[0],
        (2, replace_random_words(clean[0][1], 1, 2)),
        (3, f"{passage} {unique_text}"),
        (4, passage),
    ]
    rows += [(5, f"{random_text(5, 90)} {item}")]
    rows += [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS, 9)]
    docs = input_df = with_conflicting_columns(documents(spark, rows))
    expected_ids_by_stage = [
        [1, 1, 2, 3, 4, 5, 6],
        [1, 3, 4, 5, 6],
        [1, 3, 5, 6],
        [1, 3, 6],
    ]
    for (name, stage), ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=False
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_df.dtypes
        assert_rows_equal(docs.select("doc_id"), [(n,) for n in (*ids, None)])
    expected = [(n, text, len(text)) for n, text in (*clean, (3, unique_text))]
    assert_rows_equal(docs.select("doc_id", "text", "n_chars"), expected)
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert_rows_equal(
        chunks_df.select("doc_id").distinct(), [(1,), (3,), (6,), (None,)]
    )


def test_empty_input_produces_no_chunks(spark, tmp_path):
    write_table(tmp_path, "documents", [])
    write_table(tmp_path, "benchmark", [])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
