import numpy as np
import pytest

import corpus_pipeline
from riskframe.sources.outputs import Outputs
from tests.llm.support import (
    components_by_brute_force,
    generate_prose,
    with_clashing_columns,
)
from tests.support import read_pandas

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, tokenizer, tmp_path, monkeypatch
):
    packed = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).toPandas()
    outputs = Outputs(spark, str(tmp_path))
    documents = read_pandas(corpus_dir, "documents")
    stage_outputs = [
        outputs.read(name).toPandas() for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(df) == list(documents) for df in stage_outputs)
    filtered, exact_deduped, near_deduped, scrubbed = (
        df.set_index("doc_id").text.sort_index() for df in stage_outputs
    )

    labels = read_pandas(corpus_dir, "labels").dropna()
    assert (labels.doc_id.isin(filtered.index) == labels.quality).mean() > 0.98
    assert exact_deduped.equals(
        filtered[
            ~filtered.map(lambda text: text.encode().lower()).duplicated(keep="last")
        ]
    )
    assert (
        set(near_deduped.index)
        == set(components_by_brute_force(exact_deduped.to_dict(), 5).values())
        != set(exact_deduped.index)
    )
    has_secret = near_deduped.str.contains("AKIA[A-Z0-9]{12}|[0-9a-f]{32}")
    assert has_secret.any() and scrubbed[~has_secret].equals(near_deduped[~has_secret])
    assert not scrubbed.str.contains("AKIA[A-Z0-9]{12}|[0-9a-f]{32}").any()
    assert (stage_outputs[-1].n_chars == stage_outputs[-1].text.str.len()).all()
    tokens = packed.sort_values("piece").groupby("doc_id").ids.agg(b"".join)
    decoded = {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist(), False)
        for doc_id, ids in tokens.items()
    }
    assert decoded == scrubbed.to_dict()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == len(packed)


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, table, tmp_path, is_empty
):
    # The password is a dummy test value.
    texts = [
        (None, generate_prose(1, 30)),
        (1, None),
        (2, ""),
        *[(3, "password=hunter2hunter2")] * 2,
        (4, generate_prose(4, 3000)),
    ]
    rows = (
        [] if is_empty else [(doc_id, text, None, None, None) for doc_id, text in texts]
    )
    with_clashing_columns(table(DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table("doc_id long, quality int", []).write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.collect()} == (
        set() if is_empty else {None, 3, 4}
    )
