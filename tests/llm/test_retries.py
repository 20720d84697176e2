"""Test that results are unchanged when tasks fail mid-execution and are retried."""

import pytest

from tests.llm.samples import apply_random_edits, create_df, generate_prose
from tests.support import assert_df_equal, fail_first_task_attempt
from watchmart.llm import files, jobs
from watchmart.llm.jaccard_join import near_duplicate_groups
from watchmart.llm.line_dedup import remove_repeated_lines
from watchmart.llm.packing import pack_documents
from watchmart.llm.substring_dedup import remove_repeated_substrings
from watchmart.llm.warc_reader import list_captures, read_archives
from watchmart.llm.warc_writer import ArchiveLayout, write_archives
from watchmart.workspace import materialize, create_scratch_folder


def packed(documents):
    return pack_documents(documents, jobs.load_vocabulary(documents.sparkSession, 2))


def archived(documents):
    archive_dir = create_scratch_folder(documents.sparkSession, "archives")
    pages_df = documents.selectExpr(
        "doc_id AS page_id", "'http://example.org/' AS url", "text AS html"
    )
    write_archives(
        pages_df, archive_dir, ArchiveLayout(segment_bytes=300, file_bytes=1000)
    )
    return list_captures(read_archives(documents.sparkSession, archive_dir))


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicate_groups,
        remove_repeated_lines,
        remove_repeated_substrings,
        packed,
        archived,
    ],
)
def test_task_retries_do_not_change_results(spark, rng, operator):
    base_texts = [generate_prose(rng, 90) for _ in range(10)]
    texts = [
        apply_random_edits(rng, rng.choice(base_texts), rng.randrange(2))
        for _ in range(40)
    ]
    documents_df = materialize(create_df(spark, enumerate(texts)), "documents")
    assert_df_equal(
        operator(fail_first_task_attempt(documents_df)), operator(documents_df)
    )


def test_failed_write_leaves_no_visible_file(tmp_path):
    with pytest.raises(ZeroDivisionError), files.create_file(
        f"file:{tmp_path}/part"
    ) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert not list(tmp_path.glob("[!.]*"))
    for content in (b"first attempt", b"second attempt"):
        with files.create_file(f"file:{tmp_path}/part") as stream:
            stream.write(content)
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"second attempt"]
