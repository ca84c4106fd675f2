from pyspark.sql import functions as F

from riskframe.llm import jobs, jobs_sql
from riskframe.llm.bloom import build_duplicate_filter
from riskframe.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.support import DOCS_SCHEMA, with_clashing_columns
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

ROWS = [
    (1, "Abc"),
    (2, "aBC"),
    (2, "aBC"),
    (3, "É"),
    (4, "é"),
    (5, None),
    (6, ""),
    (None, "abc"),
    (None, "alone"),
]


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    assert_same_table(
        jobs.exact_duplicates(spark, corpus_dir),
        run_sql(jobs_sql.EXACT_DUPLICATES, corpus_dir),
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    # The last 1,000 rows duplicate the first 1,000, which are in a different partition. The filter has two shards.
    digests = spark.range(0, 101_000, 1, 4).select(
        F.unhex(F.sha2(F.expr("string(id % 100000)"), 256)).alias("d"), "id"
    )
    may_repeat = build_duplicate_filter(digests.select("d")).may_repeat
    flagged_counts = dict(
        digests.filter(may_repeat("d"))
        .groupBy(F.expr("id % 100000 < 1000"))
        .count()
        .collect()
    )
    assert flagged_counts[True] == 2000 and flagged_counts.get(False, 0) < 50


def test_unique_rows_do_not_saturate_bloom_filter(spark):
    # 4,000 bytes is two bytes per duplicated digest, but only a tenth of a bit per row.
    digests = spark.range(0, 302_000, 1, 4).select(
        F.unhex(F.sha2(F.expr("string(id % 300000)"), 256)).alias("d"), "id"
    )
    bloom = build_duplicate_filter(digests.select("d"), max_bytes=4000)
    flagged_counts = dict(
        digests.filter(bloom.may_repeat("d"))
        .groupBy(F.expr("id % 300000 < 2000"))
        .count()
        .collect()
    )
    assert (
        bloom.folded.value.nbytes == 4000
        and flagged_counts[True] == 4000
        and flagged_counts[False] < 3000
    )


def test_result_is_exact_with_saturated_filter_and_skewed_group(
    spark, many_tasks, no_broadcast
):
    docs = spark.range(0, 3000, 1, 3).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'same', string(id)) AS text"
    )
    expected = [
        (n, 2997, 1000, n == 2997) if n % 3 == 0 else (n, n, 1, True)
        for n in range(3000)
    ]
    assert (
        collect_sorted_rows(
            exact_duplicate_groups(docs, max_filter_bytes=8).drop("digest")
        )
        == expected
    )


def test_grouping_handles_nulls_mixed_case_and_duplicate_rows(table):
    assert collect_sorted_rows(
        exact_duplicate_groups(with_clashing_columns(table(DOCS_SCHEMA, ROWS))).drop(
            "digest"
        )
    ) == [
        (None, None, 1, True),
        (None, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
    ]


def test_deduplication_keeps_one_full_row_per_text_and_shuffles_only_candidates(table):
    docs = with_clashing_columns(table(DOCS_SCHEMA, ROWS))
    deduped_df = drop_exact_duplicates(docs)
    assert (
        deduped_df.columns == docs.columns
        and get_physical_plan(deduped_df).count(") Exchange") == 1
    )
    assert [row[:3] for row in collect_sorted_rows(deduped_df)] == [
        (None, "alone", "row"),
        (2, "aBC", "row"),
        (3, "É", "row"),
        (4, "é", "row"),
        (6, "", "row"),
    ]


def test_handles_empty_input(table):
    assert (
        exact_duplicate_groups(table(DOCS_SCHEMA, [])).isEmpty()
        and drop_exact_duplicates(table(DOCS_SCHEMA, [])).isEmpty()
    )
