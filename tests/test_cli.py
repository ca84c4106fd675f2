import shutil

from riskframe import cli
from riskframe.sources.catalog import Catalog
from riskframe.sources.csv_files import write_csv
from tests.support import read_pandas


def test_list_prints_jobs_with_descriptions(capsys):
    cli.main(["list"])
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        job_descriptions["card_balance_means"]
        == "Average each customer's monthly card balances."
    )
    assert "tune" not in job_descriptions


def test_run_reads_ingested_tables(spark, tiny_dir, tmp_path, outputs):
    write_csv(
        Catalog(spark, tiny_dir).table("credit_card_balance"),
        f"{tmp_path}/credit_card_balance.csv",
    )
    cli.main(
        [
            "ingest",
            "--delivery",
            str(tmp_path),
            "--out",
            f"{tmp_path}/tables",
            "--tables",
            "credit_card_balance",
        ]
    )
    cli.main(
        [
            "run",
            "card_balance_means",
            "--data",
            f"{tmp_path}/tables",
            "--out",
            outputs.root,
        ]
    )
    n_customers = read_pandas(tiny_dir, "credit_card_balance").sk_id_curr.nunique()
    assert outputs.read("card_balance_means").count() == n_customers


def test_merge_bureau_upserts_records_and_follow_streams_requests(
    spark, tiny_dir, tmp_path, capsys
):
    catalog = Catalog(spark, tiny_dir)
    write_csv(catalog.table("bureau"), f"{tmp_path}/bureau.csv")
    cli.main(
        [
            "merge-bureau",
            "march",
            "--delivery",
            str(tmp_path),
            "--out",
            f"{tmp_path}/debts",
        ]
    )
    assert "inserted" in capsys.readouterr().out
    (tmp_path / "inbox").mkdir()
    shutil.copy(catalog.path("score_requests"), tmp_path / "inbox")
    cli.main(
        [
            "follow",
            "answers",
            "--inbox",
            f"{tmp_path}/inbox",
            "--data",
            tiny_dir,
            "--out",
            f"{tmp_path}/live",
        ]
    )
    assert "granted" in capsys.readouterr().out
