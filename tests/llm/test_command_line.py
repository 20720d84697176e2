import pytest

from tests.llm.brute_force import packed_ids
from tests.llm.samples import create_df, generate_prose
from tests.support import assert_rows, assert_df_equal
from watchmart.llm import jobs
from watchmart.llm.__main__ import main
from watchmart.llm.token_files import read_token_files


def test_runs_job_by_name(spark, sample_dir, tmp_path):
    main(
        ["url_verdicts", "--data", sample_dir, "--output", f"{tmp_path}/verdicts"],
        spark,
    )
    assert_df_equal(
        spark.read.parquet(f"{tmp_path}/verdicts"), jobs.url_verdicts(spark, sample_dir)
    )


def test_token_files_use_specified_path_and_tokenizer(
    spark, rng, tmp_path, tokenizer_dir, token_ids
):
    texts = {doc_id: generate_prose(rng, 40) for doc_id in range(5)}
    tokenizer_name = "byte_bpe_50k.json"
    create_df(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    options = [
        "--files",
        f"{tmp_path}/tokens",
        "--tokenizer",
        str(tokenizer_dir / tokenizer_name),
    ]
    main(
        [
            "stored_tokens",
            "--data",
            str(tmp_path),
            "--output",
            f"{tmp_path}/listing",
            *options,
        ],
        spark,
    )
    expected = (
        (doc_id, packed_ids(ids))
        for doc_id, ids in token_ids(
            texts, jobs.TOKEN_FILE_END_ID, tokenizer_name
        ).items()
    )
    assert_rows(
        read_token_files(spark, f"{tmp_path}/tokens").select("doc_id", "ids"), *expected
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in jobs.JOBS)
