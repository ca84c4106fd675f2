import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import generate_prose

# Synthetic examples of edge cases that occasionally occur in real data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "Ünï çödé 😀 <|endoftext|> it's\r\n\n  12",
    generate_prose(0, 40_000),
    None,
]
EDGE_CASE_VECTORS = [
    None,
    [None] * 64,
    [float("nan")] * 64,
    [float("inf")] * 64,
    [0.0] * 64,
    [0.125] * 64,
    [0.125] * 64,
]
EDGE_CASE_URLS = [
    None,
    "",
    "a.org/es/",
    "HTTP://A.Example.ORG/es/?x",
    "x://org",
    "x://org?/",
    "x://notorg/",
    "://com/de/",
]


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    """Write the sample corpus plus edge-case rows (IDs from 100,000 in steps of 50) and return its directory."""
    out_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [{"text": text} for text in EDGE_CASE_TEXTS],
        "embeddings": [{"embedding": vector} for vector in EDGE_CASE_VECTORS],
        "pages": [{"url": url} for url in EDGE_CASE_URLS],
        "labels": [{}],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        rows_with_ids = [
            {table.column_names[0]: 100_000 + 50 * i, **row}
            for i, row in enumerate(rows)
        ]
        extended_table = pa.concat_tables(
            [table, pa.Table.from_pylist(rows_with_ids, table.schema)]
        )
        pq.write_table(extended_table, out_dir / f"{name}.parquet")
    return str(out_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir: str) -> dict[int, str]:
    """Map each document ID to its text, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
