"""Document quality scoring from text and source site, using hierarchical empirical Bayes.

A classifier predicts the probability that each document is good. These probabilities (or the labels, where available)
are summed per host and per path within a host to update Beta priors: a path shrinks towards its host, and a host
towards the corpus mean. Shrinkage strength is also estimated from the corpus, from the between-site variance in excess
of sampling noise. A document's prior is the leave-one-out posterior of its path, which is then updated with the
classifier's likelihood ratio.

Texts are not truncated, and null or whitespace-only texts are always rejected. A null host or path is treated as a
separate site. Null labels are ignored and conflicting labels are averaged; with no labels, all non-blank texts are
kept. Duplicate rows and rows with null ids are scored like any others. The threshold is inclusive. Empty input
produces an empty result.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import text_or_empty
from riskframe.llm.quality_classifier import MAX_TRAINING_ROWS, fit_classifier
from riskframe.operators.joins import broadcast_if_small, join_group_summary
from riskframe.sources.storage import materialize

# Bounds on prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 10_000.0
# Clip site priors away from 0 and 1, so that strong evidence from the text can always override them.
_MAX_SITE_PURITY = 0.99


@dataclass(frozen=True)
class QualityFilter:
    """Quality filter with configurable input columns. `labels` tables have `key` and `label` (1 = good, 0 = bad)."""

    host: str
    path: str
    key: str = "doc_id"
    text: str = "text"
    label: str = "quality"
    threshold: float = 0.5
    max_training_rows: int = MAX_TRAINING_ROWS

    def scores(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each row's `key`, `text_probability`, `host_prior`, `path_prior`, final `probability` and `kept`."""
        columns = "text_probability", "host_prior", "path_prior", "probability", "kept"
        return self._judge(docs, labels).select(
            F.col("row.id").alias(self.key), *columns
        )

    def keep_good(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, preserving all columns regardless of name."""
        rejected_keys = broadcast_if_small(
            self._judge(docs, labels).filter("NOT kept").select("row").distinct()
        )
        keyed_rows = docs.select(F.struct("*").alias("columns"), self._row_key(docs))
        return keyed_rows.join(rejected_keys, "row", "left_anti").select("columns.*")

    def _row_key(self, docs: DataFrame) -> Column:
        content_hash = F.xxhash64(docs[self.text], docs[self.host], docs[self.path])
        return F.struct(
            docs[self.key].alias("id"), content_hash.alias("content")
        ).alias("row")

    def _judge(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        labels_by_id = labels.groupBy(labels[self.key].alias("id"))
        mean_labels = labels_by_id.agg(
            F.avg(labels[self.label].cast("double")).alias("label")
        ).dropna()
        classifier = fit_classifier(
            docs, mean_labels, self.key, self.text, self.max_training_rows
        )
        scored = docs.select(
            self._row_key(docs),
            F.struct(
                docs[self.host].alias("host"), docs[self.path].alias("path")
            ).alias("site"),
            text_or_empty(self.text).rlike(r"\S").alias("has_words"),
            classifier.log_odds(self.text).alias("log_odds"),
        ).withColumn("text_probability", _sigmoid(F.col("log_odds")))
        labelled = scored.join(
            broadcast_if_small(mean_labels), F.col("row.id") == F.col("id"), "left"
        )
        evidence = materialize(
            labelled.select(
                *scored.columns, F.coalesce("label", "text_probability").alias("good")
            )
        )

        prior = F.least(
            F.greatest("path_prior", F.lit(1 - _MAX_SITE_PURITY)),
            F.lit(_MAX_SITE_PURITY),
        )
        log_bayes_factor = F.col("log_odds") - math.log(
            classifier.good_share / (1 - classifier.good_share)
        )
        posterior = F.when(
            F.col("has_words"), _sigmoid(F.log(prior / (1 - prior)) + log_bayes_factor)
        ).otherwise(0.0)
        predictions = with_site_priors(evidence).withColumn("probability", posterior)
        return predictions.withColumn("kept", F.col("probability") >= self.threshold)


def with_site_priors(evidence: DataFrame) -> DataFrame:
    """Add `host_prior` and `path_prior`: the leave-one-out posterior fraction of good documents per host and path.

    `evidence` must be materialized and have the columns `row`, `site` (host, path) and `good` (0 to 1).
    """
    aggs = (
        F.count("*").cast("double").alias("n"),
        F.sum("good").alias("sum"),
        F.sum(F.pow("good", 2)).alias("squares"),
    )
    paths = materialize(
        evidence.groupBy("site").agg(*aggs).withColumn("host", F.struct("site.host"))
    )
    hosts = materialize(
        paths.groupBy("host").agg(
            F.sum("n").alias("host_n"),
            F.sum("sum").alias("host_sum"),
            F.sum("squares").alias("squares"),
            F.count("*").alias("paths"),
            F.expr("sum(sum * sum / n)").alias("path_squares"),
            F.expr("sum(n * n)").alias("size_squares"),
        )
    )
    corpus_mean, host_strength, path_strength = _estimate_priors(hosts)
    sites = join_group_summary(
        paths.drop("squares"),
        hosts.select("host", "host_n", "host_sum"),
        ["host"],
        "site",
    )
    row_score = F.col("good")
    host_prior = (F.col("host_sum") - row_score + host_strength * corpus_mean) / (
        F.col("host_n") - 1 + host_strength
    )
    path_prior = (F.col("sum") - row_score + path_strength * host_prior) / (
        F.col("n") - 1 + path_strength
    )
    joined = join_group_summary(evidence, sites.drop("host"), ["site"], "row")
    return joined.select(
        *evidence.columns,
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
    )


def _estimate_priors(hosts: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths, as pseudo-counts of documents.

    Uses the method of moments: prior strength is the within-path variance divided by the variance between hosts
    (or between the paths of one host) in excess of sampling noise.
    """
    totals = hosts.selectExpr(
        "count(*) AS hosts",
        "sum(paths) AS paths",
        "sum(host_n) AS n",
        "sum(host_sum) / sum(host_n) AS mean",
        "sum(squares - path_squares) AS within_paths",
        "sum(path_squares - host_sum * host_sum / host_n) AS between_paths",
        "sum(host_sum * host_sum / host_n) - pow(sum(host_sum), 2) / sum(host_n) AS between_hosts",
        "sum(host_n - size_squares / host_n) AS path_weight",
        "sum(host_n) - sum(host_n * host_n) / sum(host_n) AS host_weight",
    ).first()
    if not totals.hosts:
        return 0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR

    def estimate_variance(sum_squares: float, weight: float) -> float:
        return max(sum_squares / weight, 0.0) if weight > 0.5 else 0.0

    doc_var = estimate_variance(totals.within_paths, totals.n - totals.paths)
    path_var = estimate_variance(
        totals.between_paths - (totals.paths - totals.hosts) * doc_var,
        totals.path_weight,
    )
    host_var = estimate_variance(
        totals.between_hosts - (totals.hosts - 1) * doc_var, totals.host_weight
    )
    host_strength, path_strength = (
        (
            min(max(doc_var / group_var, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
            if group_var
            else _STRONGEST_PRIOR
        )
        for group_var in (host_var, path_var)
    )
    return totals.mean, host_strength, path_strength


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2
