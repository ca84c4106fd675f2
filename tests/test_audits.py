"""Tests for audit behaviour that the reference SQL does not cover."""

import math

import pytest

from riskframe.operators.drift import population_stability_index
from riskframe.plans import audits
from tests.support import collect_sorted_rows

FEATURES_SCHEMA = "amount double, empty int, level string"


def test_invalid_rows_are_quarantined_with_failure_reason(spark, rough_dir, outputs):
    audit_rows = {
        row[:2]: row
        for row in audits.history_link_audit(spark, rough_dir, outputs.root).collect()
    }
    for link in audits.LINKS:
        fault_counts = dict(
            outputs.read(f"quarantine_{link.child}_{link.key}")
            .groupBy("fault")
            .count()
            .collect()
        )
        row = audit_rows[link.child, link.parent]
        assert (fault_counts.get("null_id", 0), fault_counts.get("unknown_id", 0)) == (
            row.n_null_id,
            row.n_orphans,
        )
    assert any(row.n_null_id for row in audit_rows.values()) and any(
        row.n_orphans for row in audit_rows.values()
    )


def test_psi_for_identical_disjoint_and_empty_inputs(table):
    expected = table(FEATURES_SCHEMA, [(amount, None, "a") for amount in range(100)])

    def compute_psi(actual) -> list[tuple]:
        return collect_sorted_rows(
            population_stability_index(expected, actual, expected.columns)
        )

    assert compute_psi(expected) == [
        ("amount", 10, 0),
        ("empty", 1, 0),
        ("level", 1, 0),
    ]
    assert compute_psi(table(FEATURES_SCHEMA, [])) == [
        ("amount", 10, None),
        ("empty", 1, None),
        ("level", 1, None),
    ]
    disjoint_psi = pytest.approx(2 * 0.9999 * math.log(10_000))
    assert compute_psi(table(FEATURES_SCHEMA, [(1, 7, "A")]))[1:] == [
        ("empty", 2, disjoint_psi),
        ("level", 2, disjoint_psi),
    ]
