import threading

from riskframe.session import map_concurrently


def test_concurrent_actions_inherit_but_do_not_share_job_properties(spark):
    """Spark stores the running query's execution ID in local properties, so each thread needs its own copy."""
    sc = spark.sparkContext
    barrier = threading.Barrier(3, timeout=30)

    def action(name):
        inherited = sc.getLocalProperty("owner")
        barrier.wait()
        sc.setLocalProperty("owner", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    assert map_concurrently(action, "abc") == [
        ("caller", "a"),
        ("caller", "b"),
        ("caller", "c"),
    ]
    assert sc.getLocalProperty("owner") == "caller"
