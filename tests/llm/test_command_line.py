"""Tests for running corpus queries from the command line."""

import pytest

from skytally.llm.__main__ import main
from tests.comparing import rows
from tests.llm.corpus import make_documents_df


def test_runs_query_by_name_and_rejects_unknown_query(spark, tmp_path):
    make_documents_df(spark, [(1, "Released under the MIT License.")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    path_args = ["--data-dir", str(tmp_path), "--output", str(tmp_path / "notices")]
    main(["license_notices", *path_args])
    assert rows(spark.read.parquet(path_args[-1]), "doc_id", "license") == [(1, "MIT")]
    with pytest.raises(SystemExit):
        main(["read_corpus_table", *path_args])
