import pyarrow as pa
from pyspark.sql import functions as F

from riskframe.llm import batches


def test_worker_releases_unused_memory_before_and_after_each_batch(spark, monkeypatch):
    calls, captured_funcs = [], []

    class FakeMemoryPool:
        def release_unused(self):
            calls.append("release")

    def process_block(block):
        calls.append("work")
        return block

    def capture_udf(func, return_type, arrow_udf=F.arrow_udf):
        captured_funcs.append(func)
        return arrow_udf(func, return_type)

    monkeypatch.setattr(pa, "system_memory_pool", FakeMemoryPool)
    monkeypatch.setattr(pa, "set_memory_pool", lambda pool: None)
    monkeypatch.setattr(F, "arrow_udf", capture_udf)
    batches.map_blocks(process_block, F.col("text"), "string")
    assert captured_funcs[0](pa.array(["a", "b"])).to_pylist() == ["a", "b"]
    assert calls == ["release", "work", "release"]
