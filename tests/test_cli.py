import re
from pathlib import Path

import pytest

from fareledger.catalog import jobs
from fareledger.cli import main
from fareledger.sources.store import Store
from tests.examples import queued, make_billable_tables
from tests.support import values


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(jobs())


def test_run_applies_settings_and_writes_store_and_result(
    spark, tables, out_dir, tmp_path
):
    settings_path = tmp_path / "agency.toml"
    result_path = str(tmp_path / "result")
    settings_path.write_text("[tariffs]\none_way = 7.5\n")
    command = [
        "run",
        "admin_fees",
        "--data",
        tables(**make_billable_tables(1)),
        "--out",
        out_dir,
    ]
    main([*command, "--settings", str(settings_path), "--result", result_path])
    assert values(spark.read.parquet(result_path), "amount") == [(7.5,)]
    assert values(Store(spark, out_dir).read("admin_fee_lines"), "commission_base") == [
        (7.5,)
    ]


def test_run_previews_only_selected_branches(spark, tables, capsys):
    data_dir = tables(
        **make_billable_tables(1, 2, billing_queue=[queued(1), queued(2, branch="B01")])
    )
    main(["run", "invoice_totals", "--data", data_dir, "--branches", "B01"])
    output = capsys.readouterr().out
    assert "LOC2" in output and "LOC1" not in output


def test_run_rejects_option_unsupported_by_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "trip_profile", "--data", "anywhere", "--out", "somewhere"])
    assert "trip_profile takes no out_dir" in capsys.readouterr().err
