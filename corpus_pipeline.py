"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All stages except the last preserve the input columns.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.exact_duplicates import drop_exact_duplicates
from riskframe.llm.jobs import QUALITY_FILTER, SEQUENCE_TOKENS, tokenize_and_chunk
from riskframe.llm.near_duplicates import drop_near_duplicates
from riskframe.llm.packing import pack_best_fit
from riskframe.llm.secret_scan import redact, find_secret_spans
from riskframe.session import build_session
from riskframe.sources.catalog import Catalog
from riskframe.sources.outputs import Outputs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table. Null and blank texts are dropped."""
    return QUALITY_FILTER.keep_good(docs, Catalog(spark, sf_dir).table("labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (linked by 80% overlap of five-word shingles).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and recompute `n_chars`. No rows are dropped, and null text stays null."""
    redacted_df = docs.withColumn("text", redact("text", find_secret_spans("text")))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and sequence position. Null text is treated as empty."""
    return pack_best_fit(tokenize_and_chunk(docs), SEQUENCE_TOKENS, ["doc_id", "piece"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet under `out_dir` (by default a new location in the shared directory) and
    read back. Stages that already have output in `out_dir` are skipped, so a run can be resumed.
    """
    docs = Catalog(spark, sf_dir).table("documents")
    outputs = Outputs(spark, out_dir)
    for name, stage in STAGES:
        docs = (
            outputs.read(name)
            if outputs.has(name)
            else outputs.write(name, stage(spark, docs, sf_dir))
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the documents and labels tables"
    )
    parser.add_argument("--out", required=True, help="folder for each stage's result")
    options = parser.parse_args()
    run(build_session(), options.data, options.out).drop("ids").show()
