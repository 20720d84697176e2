import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.brute_force import packed_ids
from tests.llm.samples import (
    create_edge_case_df,
    create_df,
    generate_spam,
    generate_prose,
)
from tests.support import get_data_file_mtimes, failing

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def item(spark, rng, tmp_path):
    text = generate_prose(rng, 25)
    create_df(spark, [(0, text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return text


def test_pipeline_applies_all_stages_and_retains_clean_documents(
    spark, rng, item, tmp_path, token_ids
):
    clean_texts = {
        doc_id: generate_prose(rng, 200).replace("\n", " ") for doc_id in range(30)
    }
    dirty_texts = {
        40: generate_spam(rng, 0, 200),
        41: generate_prose(rng, 20),
        42: clean_texts[0],
        43: f"{clean_texts[1]}\n{(unique_text := generate_prose(rng, 300))}",
        44: clean_texts[2].replace(" ", " changed ", 1),
        45: f"{generate_prose(rng, 100)} {item} {generate_prose(rng, 100)}",
        46: None,
    }
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    packed_by_doc = {}
    for chunk in (
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        packed_by_doc[chunk.doc_id] = packed_by_doc.get(chunk.doc_id, b"") + chunk.ids
    assert packed_by_doc == {
        doc_id: packed_ids(ids)
        for doc_id, ids in token_ids(clean_texts | {43: unique_text}, 2).items()
    }


def test_failed_run_resumes_from_last_checkpoint(
    spark, rng, item, tmp_path, monkeypatch, capsys
):
    texts = [generate_prose(rng, 200).replace("\n", " ") for _ in range(10)]
    texts += [
        None,
        texts[0],
        texts[1].replace(" ", " changed ", 1),
        f"{generate_prose(rng, 100)} {item}",
    ]
    create_df(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    args = ["--data", str(tmp_path), "--output", f"{tmp_path}/stages"]
    failing_stage = ("line_dedup", lambda _spark, docs, _sf_dir: failing(docs))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="planted failure"
    ):
        patch.setattr(
            corpus_pipeline, "STAGES", [corpus_pipeline.STAGES[0], failing_stage]
        )
        corpus_pipeline.main(args, spark)
    checkpoint_mtimes = get_data_file_mtimes(tmp_path / "stages/quality_rules")

    corpus_pipeline.main(args, spark)
    assert (
        checkpoint_mtimes
        and get_data_file_mtimes(tmp_path / "stages/quality_rules") == checkpoint_mtimes
    )
    expected_counts = zip(STAGES, [13, 12, 11, 10, 10], strict=True)
    assert capsys.readouterr().out.splitlines() == [
        f"{name}: {count} documents" for name, count in expected_counts
    ]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_texts, item, tmp_path, name
):
    docs_df = create_edge_case_df(spark, odd_texts).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result_df, empty_result_df = (
        STAGES[name](spark, df, str(tmp_path)) for df in (docs_df, docs_df.limit(0))
    )
    assert (1 << 63) - 1 in {row.doc_id for row in result_df.collect()}
    assert (
        empty_result_df.collect() == [] and empty_result_df.dtypes == result_df.dtypes
    )
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
