from dataclasses import replace

import numpy as np
import pytest

from riskframe.llm import jobs
from riskframe.llm.quality import QualityFilter, with_site_priors
from riskframe.sources.catalog import Catalog
from tests.llm.support import generate_prose, with_clashing_columns
from tests.support import read_pandas, collect_sorted_rows

SITE_DOCS_SCHEMA = "doc_id long, text string, host string, path string"
LABELS_SCHEMA = "doc_id long, quality int"
SITE_QUALITY_FILTER = QualityFilter(host="host", path="path")


def test_held_out_accuracy_with_capped_training_set(spark, corpus_dir, corpus_texts):
    catalog = Catalog(spark, corpus_dir)
    train_labels = catalog.table("labels").where("doc_id % 2 = 0")
    scores = (
        replace(jobs.QUALITY_FILTER, max_training_rows=150)
        .scores(catalog.table("documents"), train_labels)
        .toPandas()
    )
    assert (
        sorted(scores.doc_id) == sorted(corpus_texts)
        and scores.probability.between(0, 1).all()
    )
    held_out = scores.merge(read_pandas(corpus_dir, "labels").query("doc_id % 2 == 1"))
    assert len(held_out) > 150 and (held_out.kept == held_out.quality).mean() > 0.97


def test_site_priors_shrink_sparse_sites_and_recover_prior_strength(table):
    rng = np.random.default_rng(0)
    rates = rng.beta(6, 4, 400)
    rows = [
        (f"h{host}", "/", float(rng.random() < rate))
        for host, rate in enumerate(rates)
        for _ in range(30)
    ]
    rows += (
        [("large", "/bad", 0.0)] * 60
        + [("large", "/new", 1.0), ("alone", None, 0.0)]
        + [("small", "/", 0.0)] * 3
    )
    site_labels = table("host string, path string, good double", rows)
    site_labels = site_labels.selectExpr(
        "monotonically_increasing_id() AS row", "struct(host, path) AS site", "good"
    )
    priors = {
        tuple(row.site): row
        for row in with_site_priors(site_labels)
        .where("site.host NOT LIKE 'h%'")
        .collect()
    }
    global_mean = np.mean([row[2] for row in rows])

    assert priors["alone", None].path_prior == pytest.approx(global_mean)
    small_host_prior = priors["small", "/"].host_prior
    assert 2 * small_host_prior / (global_mean - small_host_prior) == pytest.approx(
        6 + 4, rel=0.3
    )
    assert (
        priors["large", "/bad"].path_prior < priors["large", "/bad"].host_prior < 0.15
    )
    assert priors["large", "/new"].path_prior == pytest.approx(
        priors["large", "/new"].host_prior
    )


def test_site_priors_determine_prediction_for_identical_texts(table):
    sites = [
        ("good.test", "/", 1),
        ("bad.test", "/", 0),
        ("mixed.test", "/news", 1),
        ("mixed.test", "/spam", 0),
    ]
    docs = table(
        SITE_DOCS_SCHEMA,
        [
            (doc_id, generate_prose(0, 50), *sites[doc_id % 4][:2])
            for doc_id in range(124)
        ],
    )
    labels = table(
        LABELS_SCHEMA, [(doc_id, sites[doc_id % 4][2]) for doc_id in range(4, 124)]
    )
    assert collect_sorted_rows(
        SITE_QUALITY_FILTER.keep_good(docs, labels).where("doc_id < 4").select("doc_id")
    ) == [(0,), (2,)]


def test_handles_nulls_duplicates_long_texts_and_conflicting_labels(table):
    # The spam text is synthetic test data.
    spam = "BUY!! NOW!! " * 40
    train_rows = [
        (doc_id, generate_prose(doc_id, 80) if doc_id % 2 else spam * doc_id, "h", "/")
        for doc_id in range(10, 50)
    ]
    edge_cases = [
        (None, generate_prose(1, 80)),
        (None, spam),
        (1, None),
        (2, " "),
        *[(3, generate_prose(3, 80))] * 2,
        (4, spam * 5000),
    ]
    docs = with_clashing_columns(
        table(
            SITE_DOCS_SCHEMA, [*train_rows, *((*row, None, None) for row in edge_cases)]
        )
    )
    noisy_labels = [(11, 0), (11, 1), (3, None), (None, 0), (77, 1)]
    labels = table(
        LABELS_SCHEMA,
        [*((doc_id, doc_id % 2) for doc_id in range(10, 50)), *noisy_labels],
    )
    filtered_df = SITE_QUALITY_FILTER.keep_good(docs, with_clashing_columns(labels))
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(
        filtered_df.where("host IS NULL").select("doc_id", "text")
    ) == [edge_cases[0], edge_cases[4], edge_cases[5]]


def test_handles_empty_labels_or_documents(table):
    docs = table(SITE_DOCS_SCHEMA, [(1, "text", "h", "/"), (2, "", "h", "/")])
    assert collect_sorted_rows(
        SITE_QUALITY_FILTER.scores(docs, table(LABELS_SCHEMA, [])).select(
            "probability", "kept"
        )
    ) == [(0, False), (0.5, True)]
    assert SITE_QUALITY_FILTER.keep_good(
        docs.limit(0), table(LABELS_SCHEMA, [(1, 1)])
    ).isEmpty()
