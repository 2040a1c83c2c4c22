import pytest

from loadbay.llm.__main__ import JOBS, main
from loadbay.llm.queries import shard_documents
from tests.support import rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(job.__name__.replace("_", "-") in help_words for job in JOBS)


def test_job_writes_full_result(spark, small_dir, tmp_path):
    output = str(tmp_path / "shards")
    main(["shard-documents", "--corpus", small_dir, "--output", output])
    assert rows(spark.read.parquet(output)) == rows(shard_documents(spark, small_dir))
