"""Monitoring and data quality audits for the production model and its input data."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.columns import columns_except
from riskframe.operators.drift import population_stability_index
from riskframe.operators.joins import join_group_summary
from riskframe.operators.ranking import with_running_totals
from riskframe.operators.reshape import unpivot_text, union_all
from riskframe.plans.mart import HISTORIES
from riskframe.plans.scoring import score_train_applicants
from riskframe.session import map_concurrently
from riskframe.sources.catalog import APPLICANT_ID, NON_FEATURE_COLUMNS, TARGET, Catalog
from riskframe.sources.outputs import Outputs
from riskframe.sources.storage import materialize

SCORE_BANDS = 10
PROTECTED_ATTRIBUTES = ("code_gender", "name_family_status", "age_decade")


class ForeignKey(NamedTuple):
    """A relationship in which the `child` table references the `parent` table by `key`."""

    child: str
    parent: str
    key: str


BOTH_APPLICATIONS = "applications"
LINKS = (
    *(
        ForeignKey(history.table, BOTH_APPLICATIONS, APPLICANT_ID)
        for history in HISTORIES
    ),
    ForeignKey("pos_cash_balance", "previous_application", "sk_id_prev"),
    ForeignKey("installments_payments", "previous_application", "sk_id_prev"),
    ForeignKey("credit_card_balance", "previous_application", "sk_id_prev"),
    ForeignKey("bureau_balance", "bureau", "sk_id_bureau"),
)


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between training and new applicants."""
    splits = Catalog(spark, data_dir).sides()
    return population_stability_index(
        splits["train"],
        splits["test"],
        columns_except(splits["train"], NON_FEATURE_COLUMNS),
    )


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate, cumulative capture rate and Kolmogorov-Smirnov gap per production score decile.

    Band 1 is the riskiest. Log odds equal to nine decimals share a band, so bands may be uneven or missing.
    """
    score_groups = score_train_applicants(Catalog(spark, data_dir)).groupBy(
        F.round("z", 9).alias("z")
    )
    score_counts = score_groups.agg(
        F.count("*").alias("n"), F.count_if(F.col(TARGET) == 1).alias("defaults")
    )
    band = F.expr(f"int(1 + {SCORE_BANDS} * (n_total - n_through) div n_total) AS band")
    agg_exprs = (
        "min(z) AS min_z",
        "max(z) AS max_z",
        "sum(n) AS n_rows",
        "sum(defaults) AS n_defaults",
    )
    bands = (
        with_running_totals(score_counts, [], ["z"], ["n"])
        .groupBy(band)
        .agg(*map(F.expr, agg_exprs))
    )

    # Unpartitioned windows are safe here: there is only one row per band.
    defaults = F.col("n_defaults")
    cumulative_window = Window.orderBy("band")
    global_window = Window.partitionBy()
    cum_default_share, cum_repaid_share = (
        F.try_divide(
            F.sum(count).over(cumulative_window), F.sum(count).over(global_window)
        )
        for count in (defaults, F.col("n_rows") - defaults)
    )
    return bands.withColumns(
        {
            "default_rate": defaults / F.col("n_rows"),
            "cum_default_share": cum_default_share,
            "cum_repaid_share": cum_repaid_share,
            "ks_gap": F.abs(cum_default_share - cum_repaid_share),
        }
    )


def decision_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the production model's approval and error rates by gender, family status and age decade.

    `grant_ratio` is a level's approval rate divided by the pooled rate of the attribute's other levels.
    """
    age_decade = F.expr("string(10 * floor(abs(days_birth) / 3652.5D))")
    scored_df = score_train_applicants(Catalog(spark, data_dir)).withColumn(
        "age_decade", age_decade
    )
    unpivoted_df = unpivot_text(
        scored_df, PROTECTED_ATTRIBUTES, [TARGET, "probability", "prediction"]
    ).dropna(subset="level")
    agg_exprs = (
        "count(*) AS n_rows",
        "avg(probability) AS mean_probability",
        "count_if(target = 1) AS defaults",
        "count_if(prediction = 0) AS grants",
        "count_if(target = 0 AND prediction = 1) AS false_alarms",
        "count_if(target = 1 AND prediction = 0) AS misses",
    )
    level_stats = materialize(
        unpivoted_df.groupBy(F.col("column_name").alias("attribute"), "level").agg(
            *map(F.expr, agg_exprs)
        )
    )
    totals = level_stats.groupBy("attribute").agg(
        F.sum("n_rows").alias("all_rows"), F.sum("grants").alias("all_grants")
    )
    # Safe to broadcast: there is one row per attribute.
    return level_stats.join(F.broadcast(totals), "attribute").selectExpr(
        "attribute",
        "level",
        "n_rows",
        "defaults / n_rows AS default_rate",
        "mean_probability",
        "grants / n_rows AS grant_rate",
        "try_divide(false_alarms, n_rows - defaults) AS false_alarm_rate",
        "try_divide(misses, defaults) AS miss_rate",
        "try_divide(grants / n_rows, try_divide(all_grants - grants, all_rows - n_rows)) AS grant_ratio",
    )


def history_link_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the referential integrity of the history tables, and count applicants and loans with no history.

    Rows that violate a foreign key are written to `quarantine_<child>_<key>`, with `link` and `fault` columns.
    """
    catalog = Catalog(spark, data_dir)
    outputs = Outputs(spark, out_dir)

    def audit_foreign_key(link: ForeignKey) -> DataFrame:
        child_df = catalog.table(link.child)
        parent_df = (
            catalog.applicants()
            if link.parent == BOTH_APPLICATIONS
            else catalog.table(link.parent)
        )
        # Reduce both sides to one row per key first, so hot keys and duplicate parents cannot cause join fan-out.
        parent_keys = (
            parent_df.select(link.key, F.lit(True).alias("known")).dropna().distinct()
        )
        key_counts = materialize(
            child_df.groupBy(link.key)
            .agg(F.count("*").alias("n"))
            .join(parent_keys, link.key, "full")
        )
        outputs.write(
            f"quarantine_{link.child}_{link.key}",
            _find_foreign_key_violations(
                child_df, key_counts.filter("known IS NULL"), link
            ),
        )
        return key_counts.selectExpr(
            f"'{link.child}' AS child_table",
            f"'{link.parent}' AS parent_table",
            "coalesce(sum(n), 0) AS n_rows",
            f"coalesce(sum(n) FILTER (WHERE {link.key} IS NULL), 0) AS n_null_id",
            f"coalesce(sum(n) FILTER (WHERE {link.key} IS NOT NULL AND known IS NULL), 0) AS n_orphans",
            "coalesce(sum(n) FILTER (WHERE known), 0) AS n_matched",
            "count(known) AS n_parents",
            "count_if(n IS NULL) AS n_childless",
        )

    return union_all(map_concurrently(audit_foreign_key, LINKS))


def _find_foreign_key_violations(
    child_df: DataFrame, unmatched_keys: DataFrame, link: ForeignKey
) -> DataFrame:
    non_null_df = child_df.dropna(subset=link.key).withColumn(
        "_row", F.xxhash64(*child_df.columns)
    )
    orphans = join_group_summary(
        non_null_df, unmatched_keys.select(link.key), [link.key], "_row", "left_semi"
    ).select(child_df.columns)
    violation_type = F.when(F.col(link.key).isNull(), "null_id").otherwise("unknown_id")
    violations = child_df.filter(F.col(link.key).isNull()).union(orphans)
    return violations.withColumns(
        {
            "link": F.lit(f"{link.child}.{link.key} -> {link.parent}"),
            "fault": violation_type,
        }
    )
