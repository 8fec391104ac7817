"""Tests for the quality classifier on held-out labels and for its components on synthetic data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm.network import fit_temperature, fit_network
from skytally.llm.quality import train_quality_model
from skytally.llm.queries import quality_scores
from skytally.llm.random_indexing import (
    DIMENSIONS,
    learn_word_vectors,
    pool_word_vectors,
)
from skytally.llm.tables import read_corpus_table
from skytally.sources.tables import literal_table
from tests.comparing import rows
from tests.llm.corpus import make_documents_df, prose, read_table_rows

LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int"}


@pytest.fixture(scope="module")
def scored(spark, sample_dir):
    return rows(quality_scores(spark, sample_dir))


def test_predicts_held_out_labels(scored, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    assert [row[:1] for row in scored] == sorted(
        read_table_rows(sample_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, y_pred in scored:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and y_pred == (score >= 0.7)
    y_true, scores, y_pred = np.array(
        [(labels[row[0]], *row[2:]) for row in scored if row[1] and row[0] in labels]
    ).T
    assert (y_true == y_pred).mean() >= 0.95
    assert y_pred[y_true == 1].mean() >= 0.98
    assert ((scores - y_true) ** 2).mean() < y_true.var() / 3


def test_scores_are_independent_of_held_out_labels_extra_columns_and_partitioning(
    spark, scored, sample_dir, tmp_path
):
    docs_df = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels_df = read_corpus_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert rows(quality_scores(spark, str(tmp_path))) == scored


def test_scores_edge_case_rows_without_truncating_long_texts(spark):
    def add_noise(text: str) -> str:
        return text.replace(" ", "!!! ")

    examples = [
        (i, add_noise(prose(i, 60)) if i % 2 else prose(i, 60)) for i in range(80)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (102, prose(1, 3000) + add_noise(prose(2, 90_000))),
        (None, prose(3, 60)),
    ]
    docs_df = make_documents_df(spark, [*examples, *examples[:5], *edge_cases])
    labels = [
        *((i, 1 - i % 2) for i in range(80)),
        (0, 1),
        (100, None),
        (None, 1),
        (999, 0),
    ]
    model = train_quality_model(
        docs_df, literal_table(spark, labels, LABEL_COLUMNS), max_training_rows=60
    )
    scores = rows(docs_df.select("doc_id", model.score("text")))
    assert len(scores) == 89
    scores = dict(scores)
    assert scores[100] == scores[101]
    assert scores[102] < 0.3 < 0.7 < scores[None]


def test_words_in_same_context_have_similar_vectors(spark):
    texts = [
        f"{prefix} {word} sleeps" for prefix in ("the", "my") for word in ("cat", "dog")
    ] + ["we count stars"]
    vectors = learn_word_vectors(
        make_documents_df(spark, enumerate([*texts, prose(1, 500)]))
    )
    cat_vec, dog_vec, count_vec = pool_word_vectors(
        pa.array(["cat", "dog", "count"]), vectors
    )[:, :DIMENSIONS]
    assert cat_vec @ dog_vec > 0.3 * (cat_vec @ cat_vec) > cat_vec @ count_vec


def test_more_slot_bits_reduce_hash_collisions(spark):
    words = sorted(set(prose(1, 3000).split()))
    docs_df = make_documents_df(spark, [(1, " ".join(words))])
    labels_df = literal_table(spark, [(1, 1)], LABEL_COLUMNS)

    def count_collisions(**options) -> int:
        vectors = train_quality_model(docs_df, labels_df, **options).vectors.value
        return len(words) - len(
            np.unique(pool_word_vectors(pa.array(words), vectors), axis=0)
        )

    assert 4 * count_collisions(slot_bits=18) < count_collisions()
    with pytest.raises(ValueError, match="slot_bits"):
        learn_word_vectors(docs_df, slot_bits=3)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_network(points[:2000], labels[:2000])
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


@pytest.mark.parametrize(
    ("labels", "probability"), [([], 0.5), ([1, 1, 1], 0.8), ([0, 0], 0.25)]
)
def test_predicts_smoothed_prior_when_a_class_is_missing(labels, probability):
    network = fit_network(np.ones((len(labels), 4)), np.array(labels))
    assert network.probabilities(np.eye(4)) == pytest.approx([probability] * 4)
