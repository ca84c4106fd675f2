"""Binary classification metrics. Class 1 is the event, a loan default."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.scalar import safe_divide
from riskframe.operators.ranking import with_running_totals

# Confusion matrix cells as (label, prediction).
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


class Payoff(NamedTuple):
    """The lender's payoff for each confusion matrix outcome."""

    tn: float
    fp: float
    fn: float
    tp: float

    def total(self) -> Column:
        """Return the total payoff, computed from the columns of `confusion_counts`."""
        return sum(
            F.col(outcome) * float(payoff) for outcome, payoff in self._asdict().items()
        )

    def mean(self) -> Column:
        """Return the mean payoff per row, or null if there are no rows."""
        return F.try_divide(self.total(), F.col("n_rows"))


# Model tuning uses the 'training' payoff; the scoring service uses the 'serving' payoff.
PAYOFFS = {
    "training": Payoff(tn=1, fp=0.5, fn=0, tp=1),
    "serving": Payoff(tn=0.5, fp=0, fn=0.25, tp=1),
}
ACCURACY = Payoff(tn=1, fp=0, fn=0, tp=1)


def confusion_counts(
    scored: DataFrame, label: str, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute `n_rows`, `tn`, `fp`, `fn` and `tp` for the `prediction` column, overall or per group."""
    count_exprs = (
        f"coalesce(sum(IF({label} = {actual} AND prediction = {predicted}, {weight}, 0)), 0) AS {outcome}"
        for outcome, (actual, predicted) in OUTCOMES.items()
    )
    return scored.groupBy(*by).agg(
        F.expr(f"coalesce(sum({weight}), 0) AS n_rows"), *map(F.expr, count_exprs)
    )


def confusion_cells(counts: DataFrame, label: str) -> DataFrame:
    """Unpivot confusion counts into four rows of label, `prediction` and `n_rows`."""
    cells = ", ".join(
        f"{actual}, {predicted}, {outcome}"
        for outcome, (actual, predicted) in OUTCOMES.items()
    )
    return counts.selectExpr(f"stack(4, {cells}) AS ({label}, prediction, n_rows)")


def with_rates(counts: DataFrame) -> DataFrame:
    """Add `accuracy` and the positive class's `precision`, `recall` and `f1`. Undefined metrics default to 0."""
    tn, fp, fn, tp = map(F.col, OUTCOMES)
    return counts.withColumns(
        {
            "accuracy": safe_divide(tp + tn, F.col("n_rows")),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )


def with_payoffs(counts: DataFrame, payoffs: Mapping[str, Payoff]) -> DataFrame:
    """Explode confusion counts by `preset`, adding its `total_payoff` and mean payoff (`business_score`)."""
    presets = (
        F.struct(
            F.lit(name).alias("preset"), payoffs[name].total().alias("total_payoff")
        )
        for name in payoffs
    )
    exploded = counts.select("*", F.inline(F.array(*presets)))
    return exploded.withColumn("business_score", F.try_divide("total_payoff", "n_rows"))


def threshold_sweep(
    scored: DataFrame, label: str, payoffs: Mapping[str, Payoff]
) -> DataFrame:
    """Compute confusion counts and payoffs at decision thresholds of 1%, 2%, ..., 99%.

    A row is predicted as 1 when its `probability` exceeds the threshold. Rows are first bucketed by the highest
    threshold they exceed, so the input is aggregated once instead of 99 times. `is_best` flags each preset's
    highest payoff, with ties broken by the lowest threshold.
    """
    bucket = F.expr(
        "floor(probability * 100) - int(probability <= floor(probability * 100) / 100) AS exceeded"
    )
    bucket_counts = scored.groupBy(label, bucket).count()
    # A zero-count bucket keeps every threshold in the result when the input is empty.
    empty_bucket = scored.sparkSession.sql(
        f"SELECT 0 AS {label}, 0L AS exceeded, 0L AS count"
    )
    predictions = (
        bucket_counts.unionByName(empty_bucket)
        .selectExpr("*", "explode(sequence(1, 99)) AS threshold_percent")
        .selectExpr("*", "int(threshold_percent <= exceeded) AS prediction")
    )
    metrics = with_payoffs(
        confusion_counts(predictions, label, ["threshold_percent"], weight="count"),
        payoffs,
    )
    payoff_window = Window.partitionBy("preset").orderBy(
        F.desc("total_payoff"), "threshold_percent"
    )
    return metrics.withColumn("is_best", F.row_number().over(payoff_window) == 1)


def exact_auc(scored: DataFrame, score: Column | str, label: str) -> DataFrame:
    """Compute the exact ROC AUC, returning one row with `events`, `nonevents` and `auc`.

    AUC is the probability that an event scores higher than a non-event, with ties counted as half. Unlike MLlib's
    evaluator, which bins scores, this ranks every distinct score. `auc` is null when either class is absent.
    """
    by_score = (
        scored.select(score, label)
        .toDF("score", "label")
        .groupBy("score")
        .agg(
            F.expr("count_if(label = 1) AS events"),
            F.expr("count_if(label = 0) AS nonevents"),
        )
    )
    return with_running_totals(by_score, [], ["score"], ["nonevents"]).selectExpr(
        "coalesce(sum(events), 0) AS events",
        "coalesce(sum(nonevents), 0) AS nonevents",
        "try_divide(sum(events * (nonevents_through - nonevents / 2)), double(sum(events)) * sum(nonevents)) AS auc",
    )


class PayoffEvaluator(Evaluator):
    """Evaluates the mean payoff of the `prediction` column for tuning. Compatible with MLlib's `CrossValidator`."""

    def __init__(self, payoff: Payoff, label: str):
        super().__init__()
        self.payoff = payoff
        self.label = label

    def _evaluate(self, dataset: DataFrame) -> float:
        return (
            confusion_counts(dataset, self.label).select(self.payoff.mean()).first()[0]
        )
