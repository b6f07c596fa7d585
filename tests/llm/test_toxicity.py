"""Tests for the recurrent toxicity classifier: gradients, held-out accuracy and long texts. Insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelcast.llm import queries
from parcelcast.llm.recurrent import TrainingPass, init_parameters, predict_windows
from parcelcast.llm.toxicity import (
    SampleLimits,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from parcelcast.llm.toxicity_model import NetworkConfig
from parcelcast.operators.reshape import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import to_pandas, assert_same_rows, pairwise_auc, write_table_like

INSULTS = ["grumblewit", "Snollop!", "dratwig,", "FUZZBRAIN"]


def random_toxic_text(seed: int, word_count: int = 60) -> str:
    rng = random.Random(seed)
    words = random_text(seed, word_count).split()
    for insult in rng.choices(INSULTS, k=4):
        words.insert(rng.randrange(len(words) + 1), insult)
    return " ".join(words)


def labelled(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int").selectExpr(
        "*", "1 AS length", "2 AS text"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_toxic_text(n) if n % 4 == 0 else random_text(n, 20 + 3 * (n - 100)))
        for n in range(100, 400)
    ]
    edge_case_labels = [(7, 1), (3, 0), (-4, 1), (5, None), (None, 1), (12, 0)]
    labels_df = labelled(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows] + edge_case_labels
    )
    return fit_toxicity_model(
        documents(spark, [*EDGE_CASE_ROWS, *rows]),
        labels_df,
        network=NetworkConfig(steps=120),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    parameters = {
        name: 3 * values.astype(float)
        for name, values in init_parameters(4, 3, rng).items()
    }
    inputs = rng.normal(size=(7, 4))
    output_grads = rng.normal(size=3)
    codes = np.array([[0, 1, 2, 3], [2, 3, 4, 5], [6, -1, -1, -1]]).T
    param_grads, input_grads = TrainingPass(parameters, inputs, codes).gradients(
        output_grads
    )
    for values, grad in [
        *((parameters[name], param_grads[name]) for name in parameters),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(predict_windows(parameters, inputs, codes) @ output_grads)
            assert grad[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_detects_toxicity_anywhere_in_long_text(model):
    clean = random_text(7, 20_000)
    toxic = random_toxic_text(8, 10)
    scores = model.scores(
        pa.array(
            [clean, f"{toxic} {clean}", f"{clean} {toxic}", f"{clean} {toxic} {clean}"]
        )
    )
    assert list(scores >= 0.5) == [False, True, True, True]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, random_toxic_text(1)), (None, random_toxic_text(2))],
    )
    scores = to_pandas(score_toxicity(docs_df, model))
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and scores.score.between(0, 1).all()
    assert (
        scores.score[scores.doc_id.isin([7, 3, -4])] == 0
    ).all() and scores.predicted.sum() == 2
    assert_same_rows(drop_toxic(docs_df, model), documents(spark, EDGE_CASE_ROWS))
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "rows, labels, sample, share",
    [
        ([], [(5, 1)], SampleLimits(), 0.0),
        (EDGE_CASE_ROWS, [], SampleLimits(), 0.0),
        (EDGE_CASE_ROWS, [(5, 1)], SampleLimits(), 1.0),
        (
            EDGE_CASE_ROWS,
            [(5, 1), (8, 0), (9, 0), (10, 0)],
            SampleLimits(characters=4),
            0.25,
        ),
    ],
)
def test_falls_back_to_base_rate_when_a_class_is_missing(
    spark, rows, labels, sample, share
):
    constant_model = fit_toxicity_model(
        documents(spark, rows), labelled(spark, labels), sample
    )
    assert list(constant_model.scores(pa.array(["anything"]))) == [share]


def test_held_out_auc_and_accuracy_meet_thresholds(spark, data_dir):
    scores = to_pandas(queries.toxic_documents(spark, data_dir))
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert pairwise_auc(held_out.toxic, held_out.score) >= 0.9
    assert (held_out.predicted == held_out.toxic).mean() >= 0.93


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, small_dir, tmp_path
):
    baseline = to_pandas(queries.toxic_documents(spark, small_dir))
    held_out_ids = set(baseline.doc_id[baseline.held_out])
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pylist()
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels
    ]
    write_table_like(
        small_dir,
        tmp_path,
        "documents",
        ({**row, "lang": None, "source": "x"} for row in docs[::-1]),
    )
    write_table_like(small_dir, tmp_path, "labels", flipped_labels)
    assert_same_rows(
        queries.toxic_documents(spark, str(tmp_path)),
        pa.Table.from_pandas(baseline),
        1e-4,
    )
