"""Tests that applicant preprocessing runs once and is shared across model families."""

from riskframe.models.classifiers import Boosted, Forest, Logistic
from riskframe.operators.scaling import ScaleModel
from riskframe.plans import experiments

FAMILIES = {
    "boosted": Boosted(n_trees=2),
    "forest": Forest(n_trees=2),
    "logistic": Logistic(oversample=True),
}


def test_preprocessing_runs_once_and_metrics_match_separate_fits(
    spark, tmp_path, outputs, monkeypatch
):
    columns = (
        "id AS sk_id_curr",
        "int(sin(id) + cos(7 * id) > 1) AS target",
        "IF(id % 9 > 0, 5 + sin(id), NULL) AS x",
    )
    spark.range(200, numPartitions=1).selectExpr(*columns).write.parquet(
        f"{tmp_path}/application_train.parquet"
    )
    scaled_row_counts = []

    def transform_spy(model, df, original_transform=ScaleModel._transform):
        scaled_row_counts.append(df.count())
        return original_transform(model, df)

    monkeypatch.setattr(experiments, "FAMILIES", FAMILIES)
    monkeypatch.setattr(ScaleModel, "_transform", transform_spy)
    results = experiments.compare_model_families(
        spark, str(tmp_path), outputs.root
    ).collect()
    assert sorted(scaled_row_counts) == [40, 160] and [
        row.family for row in results
    ] == list(FAMILIES)

    experiment = experiments.Experiment.load(spark, str(tmp_path))
    for row in results:
        model = experiment.recipe.fit(experiment.fitted, FAMILIES[row.family])
        expected = experiments.evaluate_predictions(model.transform(experiment.holdout))
        assert all(
            row[metric] == expected[metric]
            for metric in ("tn", "fp", "fn", "tp", "business_score", "auc")
        )
