"""Tests for the command-line interface."""

import pytest

from starcast.cli import main
from starcast.plans import all_jobs
from tests import brute_force
from tests.odd_tables import HEADER
from tests.support import assert_same_rows, fetch_sql_records


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_result(odd_data, output):
    options = ["--seed", "5", "--holdout-share", "0.2", "--output-dir", output.path]
    main(["train_holdout_split", odd_data, *options])
    _, holdout = brute_force.split(
        fetch_sql_records("catalog_clean", odd_data), seed=5, percent=20
    )
    expected = [(app["row_id"],) for app in holdout]
    result_df = output.table("results/train_holdout_split").read()
    assert_same_rows(
        result_df.where("split_name = 'holdout'").select("row_id"), expected
    )
    assert_same_rows(output.table("holdout").read(), [app.values() for app in holdout])


def test_load_ingests_csv_directory_and_prints_rows(tmp_path, output, capsys):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "apps.csv").write_text(f"{HEADER}\nTower Hop,GAME,4.2\n")
    main(["load", str(tmp_path / "files"), "--output-dir", output.path])
    assert "Tower Hop" in capsys.readouterr().out
    assert output.table("raw_catalog").read().count() == 1


def test_multiline_option_preserves_quoted_newlines(tmp_path, output):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "apps.csv").write_text(f'{HEADER}\n"Tower\nHop",GAME,4.2\n')
    main(["load", str(tmp_path / "files"), "--multiline", "--output-dir", output.path])
    assert_same_rows(
        output.table("raw_catalog").read().select("app"), [("Tower\nHop",)]
    )


def test_rejects_unsupported_job_option(odd_data):
    with pytest.raises(SystemExit):
        main(["catalog_audit", odd_data, "--seed", "5"])
