"""The linear scorecard that the scoring service loads from a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.scalar import sigmoid
from riskframe.functions.sql_text import literal, quote, sql_sum
from riskframe.operators.fitted import FittedTransformer

INTERCEPT = "intercept"
MAX_TERMS = 10_000

# Clamp terms to this magnitude so that positive and negative overflows cannot sum to NaN.
_LARGEST_TERM = 1e300


class Scorecard(FittedTransformer):
    """Adds the log odds `z`, the `probability` of default and the `prediction` (1 when `z` is positive).

    `z` is the intercept plus weight * (value - center) / spread for each feature; nulls contribute 0. The
    weights are inlined as literals in the query plan, so scoring reads only the feature columns and needs no join.
    """

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scorecard":
        """Load a scorecard from rows of `feature`, `center`, `spread` and `weight`, including an intercept row."""
        rows = df.select("feature", "center", "spread", "weight").take(MAX_TERMS + 1)
        terms = {feature: values for feature, *values in sorted(rows)}
        if len(rows) > MAX_TERMS or len(terms) < len(rows) or INTERCEPT not in terms:
            raise ValueError(
                f"A scorecard needs an '{INTERCEPT}' row and at most {MAX_TERMS} features, each once"
            )
        if not all(scale > 0 for _, scale, _ in terms.values()):
            raise ValueError("Every spread of a scorecard must be positive")
        return cls({"intercept": terms.pop(INTERCEPT)[2], "terms": terms})

    @property
    def centers(self) -> dict[str, float]:
        """Each feature's center, the value at which it contributes 0 to the score."""
        return {
            feature: center for feature, (center, _, _) in self.state["terms"].items()
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        if missing := sorted(set(self.centers) - set(df.columns)):
            raise ValueError(f"The rows to score lack model features: {missing}")
        exprs = [literal(self.state["intercept"])]
        for feature, (center, scale, weight) in self.state["terms"].items():
            term = f"{literal(weight)} * ({quote(feature)} - {literal(center)}) / {literal(scale)}"
            exprs.append(
                f"greatest({literal(-_LARGEST_TERM)}, least({literal(_LARGEST_TERM)}, coalesce({term}, 0)))"
            )
        z = F.col("z")
        scored_df = df.withColumn("z", F.expr(sql_sum(exprs)))
        return scored_df.withColumns(
            {"probability": sigmoid(z), "prediction": (z > 0).cast("int")}
        )
