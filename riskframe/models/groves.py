"""Build a random forest from several smaller MLlib forests (subforests).

A forest's trees are independent, so they can be trained in separate fits. In a single fit, every task holds and
shuffles the split statistics of all trees. Subforests keep these statistics small and can be trained concurrently.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.fitted import FittedTransformer
from riskframe.sources.storage import materialize


class ForestVoteAverager(FittedTransformer):
    """Replaces the subforests' raw prediction (summed vote) columns with an overall `probability` and `prediction`."""

    def _transform(self, df: DataFrame) -> DataFrame:
        neg_votes, pos_votes = (
            sum(vector_to_array(name)[label] for name in self.state) for label in (0, 1)
        )
        prob = F.col("probability")
        scored_df = df.withColumn(
            "probability", pos_votes / (neg_votes + pos_votes)
        ).drop(*self.state)
        return scored_df.withColumns(
            {
                "prediction": (prob > 0.5).cast("double"),
                "probability": array_to_vector(F.array(1 - prob, prob)),
            }
        )


def merge_subforests(
    subforests: Sequence[RandomForestClassificationModel],
) -> PipelineModel:
    """Merge subforests into a single model that weights every tree equally."""
    vote_cols = [f"_votes_{index}" for index in range(len(subforests))]
    stages = [
        subforest.setRawPredictionCol(column).setProbabilityCol("").setPredictionCol("")
        for subforest, column in zip(subforests, vote_cols)
    ]
    return PipelineModel([*stages, ForestVoteAverager(vote_cols)])


def get_subforests(forest: PipelineModel) -> list[RandomForestClassificationModel]:
    """Return the subforests of a model built by `merge_subforests`."""
    return forest.stages[:-1]


def staged_predictions(
    forest: PipelineModel, counts: Sequence[int], df: DataFrame
) -> list[DataFrame]:
    """Predict with the first n subforests for each n in `counts`, dropping `features`. Each subforest runs once."""
    *subforests, averager = forest.stages
    votes_df = materialize(PipelineModel(subforests).transform(df).drop("features"))
    return [
        ForestVoteAverager(averager.state[:count])
        .transform(votes_df)
        .drop(*averager.state)
        for count in counts
    ]
