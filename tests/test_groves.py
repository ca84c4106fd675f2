"""Tests for forests trained as sub-forests: each tree is fitted once, and each config matches a standalone fit."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from riskframe.models.classifiers import MIN_ROWS_PER_TASK, Forest
from riskframe.models.training import ModelParts, TrainingConfig
from riskframe.models.trees import export_trees

N_ROWS = MIN_ROWS_PER_TASK + 1
FOREST = Forest(n_trees=5, max_depth=2, grove_size=2)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(N_ROWS).selectExpr(
        "id", "sin(id) AS a", "cos(7 * id) AS b", "int(a + b > 1) AS y"
    )


@pytest.fixture(scope="module")
def training(rows):
    return TrainingConfig("id", "y", ["a", "b"]).training_set(rows, oversample=False)


def collect_probabilities(scored_df) -> list[float]:
    return [
        row[0]
        for row in scored_df.orderBy("id")
        .select(vector_to_array("probability")[1])
        .collect()
    ]


def test_forest_reuses_larger_fit_only_when_leading_subforests_match():
    grid = [
        FOREST,
        replace(FOREST, n_trees=4),
        replace(FOREST, n_trees=3),
        replace(FOREST, n_trees=8, max_depth=3),
    ]
    assert [config.host(grid, N_ROWS) for config in grid] == [FOREST, FOREST, *grid[2:]]
    assert [config.host(grid, N_ROWS - 1) for config in grid] == grid


def test_reloaded_forest_weights_trees_equally(rows, training, outputs):
    outputs.save_model("forest", training.fit(FOREST))
    model = outputs.load_model("forest")
    scored_pdf = model.transform(rows.where("id < 200")).toPandas()
    tree_outputs = export_trees(ModelParts.of(model).classifier).tree_values(
        scored_pdf[["a", "b"]].to_numpy()
    )
    assert tree_outputs.shape == (200, 5) and list(scored_pdf) == [
        *rows.columns,
        "probability",
        "prediction",
    ]
    np.testing.assert_allclose(
        scored_pdf.probability, tree_outputs.mean(axis=1), atol=1e-12
    )
