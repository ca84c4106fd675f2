"""Binary class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import shuffle_key, random_uniform
from riskframe.operators.joins import disable_broadcast
from riskframe.operators.neighbours import find_nearest_neighbours
from riskframe.operators.profiling import ClassCounts
from riskframe.operators.ranking import with_row_numbers
from riskframe.operators.reshape import create_metadata_df
from riskframe.session import run_concurrently
from riskframe.sources.storage import materialize

DEFAULT_NUM_NEIGHBOURS = 5

_SYNTHETIC_SCHEMA = "synthetic_no long, label int, base_id long, neighbour_id long, u double, vector array<double>"


def synthesize_minority(
    points: DataFrame,
    counts: ClassCounts,
    seed: int = 0,
    k: int = DEFAULT_NUM_NEIGHBOURS,
) -> DataFrame:
    """Generate enough minority rows to balance the classes, or none if the minority has fewer than two rows.

    `points` must have `id`, a 0/1 `label` and an array `vector`. Each synthetic row is interpolated at fraction `u`
    between a base point and one of its `k` nearest minority neighbours. Base points are assigned round-robin in
    random order, so their usage counts differ by at most one. Rows are generated from `spark.range`, so the work is
    spread across tasks even for a very small minority class.
    """
    spark = points.sparkSession
    n_minority = min(counts)
    n_synthetic = max(counts) - min(counts)
    if n_minority < 2 or not n_synthetic:
        return create_metadata_df(spark, [], _SYNTHETIC_SCHEMA)
    minority_label = counts.index(n_minority)
    minority = materialize(
        points.filter(F.col("label") == minority_label).select("id", "vector")
    )
    neighbours, base_points = run_concurrently(
        lambda: find_nearest_neighbours(minority, k, seed),
        lambda: with_row_numbers(
            minority.withColumn("draw", shuffle_key(f"base-{seed}", "id")), [], ["draw"]
        ),
    )
    segments = (
        neighbours.selectExpr("id AS base_id", "place AS choice", "neighbour_id")
        .join(
            disable_broadcast(
                minority.selectExpr("id AS neighbour_id", "vector AS end")
            ),
            "neighbour_id",
        )
        .join(
            disable_broadcast(
                base_points.selectExpr(
                    "id AS base_id", "place AS turn", "vector AS start"
                )
            ),
            "base_id",
        )
    )
    draws = spark.range(1, n_synthetic + 1).select(
        F.col("id").alias("synthetic_no"),
        (F.col("id") % n_minority + 1).alias("turn"),
        (
            F.pmod(
                shuffle_key(f"neighbour-{seed}", "id"), F.lit(min(k, n_minority - 1))
            )
            + 1
        ).alias("choice"),
        random_uniform(f"step-{seed}", "id").alias("u"),
    )
    return draws.join(disable_broadcast(segments), ["turn", "choice"]).selectExpr(
        "synthetic_no",
        f"{minority_label} AS label",
        "base_id",
        "neighbour_id",
        "u",
        "zip_with(start, end, (a, b) -> a + u * (b - a)) AS vector",
    )


def balanced_counts(counts: ClassCounts) -> ClassCounts:
    """Return the class counts after adding the rows from `synthesize_minority`."""
    return ClassCounts(max(counts), max(counts)) if min(counts) >= 2 else counts


def append_synthetic_rows(points: DataFrame, synthetic: DataFrame) -> DataFrame:
    """Union the original and synthetic rows. Original rows have an `id`; synthetic rows have a `synthetic_no`."""
    return points.unionByName(
        synthetic.select("synthetic_no", "label", "vector"), allowMissingColumns=True
    )
