"""Tests for each stage of the corpus pipeline. The injected documents and the credential are synthetic."""

import hashlib

import pytest
from pyspark import TaskContext

from corpus_pipeline import STAGES, run
from skytally.llm.tables import CORPUS_COLUMNS, DOCUMENT_COLUMNS, read_corpus_table
from skytally.plans.lineage import materialize
from skytally.sources.tables import literal_table
from tests.comparing import rows
from tests.llm.corpus import read_table_rows, with_conflicting_columns

FAKE_TOKEN = hashlib.sha1(b"made up").hexdigest()
JUNK, COPY, LEAK, SECRET, LONG, ORIGINAL = range(-1, -7, -1)


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Return each stage's output rows. Tasks reading stage input fail their first attempt to simulate executor loss."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")

    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    sample_docs = read_table_rows(sample_dir, "documents", "doc_id", "text", "lang")
    quality_texts = [
        text
        for doc_id, text, lang in sample_docs
        if labels.get(doc_id) == 1 and lang == "en" and len(text) > 2000
    ]
    first, second, third = (
        "\n".join(text[1000:1500] for text in quality_texts[start : start + 6])
        for start in (0, 6, 12)
    )
    texts = [
        (JUNK, first.replace(" ", "### ")),
        (COPY, f"{first} The end."),
        (LEAK, f"{second}\n{read_table_rows(sample_dir, 'benchmark', 'text')[2][0]}"),
        (SECRET, f'{third} token = "{FAKE_TOKEN}"'),
        (LONG, "\n".join(text[600:1000] for text in quality_texts[:6]) * 200),
        *((ORIGINAL, first), (ORIGINAL, first), (None, second), (-10, None), (-11, "")),
    ]
    injected_df = literal_table(
        spark,
        [(*pair, None, None, None) for pair in texts],
        CORPUS_COLUMNS["documents"],
    )
    docs_df = materialize(
        read_corpus_table(spark, sample_dir, "documents").union(injected_df)
    )
    outputs = []
    for _, stage in STAGES:
        input_df = with_conflicting_columns(
            docs_df.coalesce(1).mapInArrow(fail_first_attempt, docs_df.schema)
        )
        docs_df = materialize(stage(spark, input_df, sample_dir))
        outputs.append(docs_df.collect())
    return outputs


def test_each_filter_drops_its_target_document_and_retains_most_rows(results):
    remaining_ids = {JUNK, COPY, LEAK, SECRET, LONG, ORIGINAL, None}
    n_before = 1010
    for output, removed_id in zip(results, (JUNK, COPY, LEAK)):
        assert remaining_ids - {row.doc_id for row in output} == {removed_id}
        assert tuple(output[0].asDict()) == DOCUMENT_COLUMNS
        assert 0.75 * n_before < len(output) < n_before
        remaining_ids = remaining_ids - {removed_id}
        n_before = len(output)
    assert [row.doc_id for row in results[1]].count(ORIGINAL) == 1


def test_secrets_are_redacted_in_place(results):
    before, after = ({row.doc_id: row for row in output} for output in results[2:4])
    assert (
        before.keys() == after.keys()
        and tuple(after[SECRET].asDict()) == DOCUMENT_COLUMNS
    )
    assert FAKE_TOKEN not in after[SECRET].text and after[SECRET].n_chars == len(
        after[SECRET].text
    )
    assert all(
        after[doc_id] == row
        for doc_id, row in before.items()
        if "token =" not in (row.text or "").lower()
    )


def test_mixing_preserves_corpus_size(results):
    size_before, size_after = (
        sum(len((row.text or "").split()) for row in output) for output in results[3:]
    )
    max_doc_size = max(len((row.text or "").split()) for row in results[3])
    assert abs(size_after - size_before) < max_doc_size / 2 + 0.01 * size_before
    assert {row["copy"] for row in results[4]} <= {1, 2, 3}
    assert {(row.doc_id, row.text) for row in results[4]} < {
        (row.doc_id, row.text) for row in results[3]
    }


def test_empty_input_returns_empty_mix_and_preserves_batch_size_config(
    spark, tmp_path, configure
):
    configure(
        batch_bytes_key := "spark.sql.execution.arrow.maxBytesPerBatch", "12345678"
    )
    for name in ("documents", "labels", "benchmark"):
        literal_table(spark, [], CORPUS_COLUMNS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    mixed_df = run(spark, str(tmp_path))
    assert mixed_df.columns == [*DOCUMENT_COLUMNS, "copy"] and rows(mixed_df) == []
    assert spark.conf.get(batch_bytes_key) == "12345678"
