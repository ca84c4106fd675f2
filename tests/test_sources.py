from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.plans import ingest
from riskframe.sources import csv_files, storage
from riskframe.sources.batch_tables import AppendTable, KeyedTable
from riskframe.sources.catalog import Catalog
from riskframe.sources.schemas import SCHEMAS
from tests.rough_tables import EDGE_CASE_LEVELS
from tests.support import collect_sorted_rows

# Synthetic data dictionary with accented characters, quotes, a backslash and an embedded newline.
DATA_DICTIONARY_CSV = 'entry_id,source_table,source_column,description,special\n1,bureau, a ,"½ é, ""b""\nc\\",\n2,,,,\n'


def inject_task_failure(df):
    """Return the DataFrame with its last column replaced by an expression that fails any task evaluating it."""
    return df.repartition(2).withColumn(
        df.columns[-1], F.raise_error("executor lost").cast("long")
    )


def test_declared_schemas_match_tables(spark, tiny_dir):
    catalog = Catalog(spark, tiny_dir)
    assert {name: df.schema for name, df in catalog.tables(SCHEMAS).items()} == SCHEMAS
    catalog.verify(SCHEMAS)


def test_verify_reports_all_errors(spark, tiny_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{tiny_dir}/bureau.parquet").drop_columns("credit_type"),
        tmp_path / "bureau.parquet",
    )
    with pytest.raises(
        ValueError,
        match="served_model.parquet does not exist; bureau lacks credit_type:string",
    ):
        Catalog(spark, tmp_path).verify(["bureau", "served_model"])


def test_intermediate_results_use_configured_directory(spark):
    shared_dir = spark.conf.get(storage.SHARED_DIR_CONF_KEY)
    assert storage.new_scratch_path(spark, "x").startswith(shared_dir)
    assert storage.materialize(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_temp_dir(master):
    with pytest.raises(RuntimeError, match=storage.SHARED_DIR_CONF_KEY):
        storage._create_temp_dir(master)


def test_csv_round_trip_preserves_special_characters(spark, table, tmp_path):
    texts = [
        *EDGE_CASE_LEVELS,
        " ",
        "\t",
        '"',
        '""',
        '"a"',
        "\\",
        '\\"',
        "#c",
        "a\r\nb",
        "a\rb",
        "\n",
        "null",
    ]
    texts.append("x" * 9000)
    rows = [
        *((text, 2**60, 0.1, text) for text in texts),
        *[(None, None, None, None)] * 2,
        ("a", -1, 1e-300, None),
    ]
    df = table("first string, whole long, real double, last string", rows)
    csv_files.write_csv(df.coalesce(2), str(tmp_path / "t"))
    assert collect_sorted_rows(
        csv_files.read_csv(spark, str(tmp_path / "t"), df.schema)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize("text", ["b,a\n1,2\n", "a,b\n1,x\n", "a,b\n1,2,3\n"])
def test_read_csv_rejects_mismatched_header_or_malformed_row(spark, tmp_path, text):
    # The files are intentionally malformed.
    (tmp_path / "t.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv(
            spark, str(tmp_path / "t.csv"), StructType.fromDDL("a int, b int")
        ).collect()


def test_read_csv_handles_crlf_and_nan(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b'a,b\r\nNaN,x\r\n2,""\r\n')
    df = csv_files.read_csv(
        spark, str(tmp_path / "t.csv"), StructType.fromDDL("a double, b string")
    )
    assert collect_sorted_rows(df) == [(None, "x"), (2, None)]


@pytest.mark.parametrize(
    ("last_note", "is_split"), [('a ""quoted"", note', True), ("two\nlines", False)]
)
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, last_note, is_split
):
    (tmp_path / "t.csv").write_text(
        "id,note\n" + "1,plain\n" * 800_000 + f'2,"{last_note}"\n'
    )
    df = csv_files.read_csv(
        spark, str(tmp_path / "t.csv"), StructType.fromDDL("id int, note string")
    )
    assert (df.select(F.spark_partition_id()).distinct().count() > 1) == is_split
    assert collect_sorted_rows(df.groupBy("id", "note").count()) == [
        (1, "plain", 800_000),
        (2, last_note.replace('""', '"'), 1),
    ]


def test_indexed_csv_is_pandas_compatible_and_round_trips(spark, table, tmp_path):
    df = table("id long, x double", [(3, 0.5), (2**40, None)])
    csv_files.write_indexed_csv(df.coalesce(1), str(tmp_path / "t"))
    exported_pdf = pd.concat(
        pd.read_csv(path, index_col=0) for path in (tmp_path / "t").glob("*.csv")
    )
    assert exported_pdf.index.name is None and exported_pdf.id.to_dict() == {
        0: 3,
        1: 2**40,
    }
    reloaded_df = csv_files.read_indexed_csv(spark, str(tmp_path / "t"), df.schema)
    assert collect_sorted_rows(reloaded_df) == [(0, 3, 0.5), (1, 2**40, None)]


def test_schema_inference_uses_all_rows(spark, tmp_path, outputs):
    lines = [
        "whole,gappy,real,word,empty,huge",
        *[f" +1 ,1,1.5e3,1,,{10**19}"] * 500,
        "-2,,.5,1x,,1",
    ]
    (tmp_path / "t.csv").write_text("\n".join(lines))
    column_types = (
        ingest.ingest_untyped_delivery(spark, str(tmp_path), outputs.root, ["t"])
        .orderBy("column_no")
        .collect()
    )
    assert [row.inferred_type for row in column_types] == [
        "integer",
        "decimal",
        "decimal",
        "text",
        "decimal",
        "integer",
    ]
    assert [row.n_empty for row in column_types] == [0, 1, 0, 0, 501, 0]
    ingested_df = outputs.read("t").distinct()
    assert collect_sorted_rows(ingested_df) == [
        (-2, None, 0.5, "1x", None, "1"),
        (1, 1, 1500, "1", None, str(10**19)),
    ]


def test_data_dictionary_is_decoded_as_latin_1(spark, tmp_path):
    (tmp_path / "column_descriptions.csv").write_text(
        DATA_DICTIONARY_CSV, encoding="latin-1"
    )
    assert collect_sorted_rows(ingest.read_data_dictionary(spark, str(tmp_path))) == [
        (1, "bureau", " a ", '½ é, "b"\nc\\', None, 11),
        (2, None, None, None, None, None),
    ]


def test_ingestion_is_idempotent(spark, tmp_path, outputs):
    (tmp_path / "bureau_balance.csv").write_text(
        "sk_id_bureau,months_balance,status\n5,-1,C \n5,-1,C \n,,\n"
    )
    for _ in range(2):
        totals_df = ingest.ingest_delivery(
            spark, str(tmp_path), outputs.root, ["bureau_balance"]
        )
    assert outputs.read("bureau_balance").count() == 3
    assert collect_sorted_rows(totals_df.drop("table_name")) == [
        ("months_balance", 3, 1, 2, None),
        ("sk_id_bureau", 3, 1, 10, None),
        ("status", 3, 1, None, 4),
    ]


def test_missing_file_fails_ingestion_before_any_write(spark, tmp_path, outputs):
    (tmp_path / "column_descriptions.csv").write_text(
        DATA_DICTIONARY_CSV, encoding="latin-1"
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.ingest_delivery(
            spark, str(tmp_path), outputs.root, ["column_descriptions", "bureau"]
        )
    assert not outputs.has("column_descriptions")


def test_failed_write_preserves_existing_table(spark, outputs):
    outputs.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="executor lost"):
        outputs.write("numbers", inject_task_failure(spark.range(4)))
    assert outputs.read("numbers").count() == 3
    outputs.write("numbers", spark.range(5))
    assert outputs.read("numbers").count() == 5


def test_write_preserves_unrelated_files_in_output_directory(spark, outputs):
    note_path = Path(outputs.root, "numbers", "note.txt")
    note_path.parent.mkdir(parents=True)
    note_path.write_text("keep me")
    outputs.write("numbers", spark.range(3))
    outputs.report("summary", {"rows": 3})
    assert note_path.exists() and outputs.read_report("summary") == {"rows": 3}
    with pytest.raises(FileNotFoundError):
        outputs.read("absent")


def test_keyed_table_applies_each_batch_exactly_once_across_snapshots(
    spark, table, tmp_path
):
    totals_table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    for batch_number in [0, 1, 1, 2, 3, 0, 4]:
        totals_table.add(
            f"b{batch_number}",
            table("key string, n long", [(None, 1), (f"k{batch_number % 3}", 10)]),
        )
    assert collect_sorted_rows(totals_table.read()) == [
        (None, 5),
        ("k0", 20),
        ("k1", 20),
        ("k2", 10),
    ]
    assert len(list(tmp_path.glob("*snapshot*"))) == 2


def test_failed_upsert_can_be_retried(spark, table, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"])
    keyed_table.upsert("first", table("key int, n long", [(1, 1), (2, 2)]))
    updates_df = table("key int, n long", [(2, 20), (3, 30)])
    with pytest.raises(Exception, match="executor lost"):
        keyed_table.upsert("second", inject_task_failure(updates_df))
    assert collect_sorted_rows(keyed_table.read()) == [(1, 1), (2, 2)]
    keyed_table.upsert("second", updates_df)
    assert collect_sorted_rows(keyed_table.read()) == [(1, 1), (2, 20), (3, 30)]
    with pytest.raises(ValueError, match="label"):
        keyed_table.upsert("../elsewhere", updates_df)


def test_append_and_retry_do_not_list_existing_batches(spark, tmp_path, monkeypatch):
    append_table = AppendTable(spark, str(tmp_path))
    with pytest.raises(InterruptedError), append_table.folder.new_version(
        "second"
    ) as path:
        spark.range(7, 9).write.parquet(path)
        raise InterruptedError
    with monkeypatch.context() as patch:
        patch.setattr(append_table.folder.files, "children", pytest.fail)
        for batch_id, start in [
            ("first", 0),
            ("second", 2),
            ("second", 4),
            ("first", 6),
        ]:
            append_table.append(batch_id, spark.range(start, start + 2))
    assert sorted(row.id for row in append_table.read().collect()) == [0, 1, 2, 3]
