"""Tests for the command-line interface of the corpus operators."""

from airshed.llm.__main__ import main
from airshed.llm.archive_files import read_files
from airshed.llm.warc import read_warc


def test_writes_query_result_to_output_directory(spark, tiny_dir, tmp_path):
    main(["chat-examples", tiny_dir, f"{tmp_path}/out"])
    replies_df = spark.read.parquet(f"{tiny_dir}/conversations.parquet").filter(
        "role = 'assistant'"
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == replies_df.count()


def test_converts_arc_directory_to_warc(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    # Synthetic ARC record.
    (tmp_path / "arc/old.arc").write_text(
        "ftp://a.example/ - 19970101000000 text/plain 2\nhi\n"
    )
    main(["convert-arc", f"{tmp_path}/arc", f"{tmp_path}/warc"])
    assert read_warc(read_files(spark, f"{tmp_path}/warc")).first().payload == b"hi"
