"""Test the CLI, whose main use is running the full pipeline from CSV files."""

import re
import shutil
from pathlib import Path

import pytest

from starledger import cli
from starledger.runtime import create_literal_df
from starledger.sources.schemas import CUSTOMER, SALES
from starledger.sources.versioned import VersionedTable


def test_max_categories_option_is_enforced(spark, small):
    with pytest.raises(ValueError, match="over 3 values"):
        cli.main(["run", "feature_columns", small, "--max-categories", "3"])


def test_inspect_lists_unused_folders_from_previous_runs(spark, tmp_path, capsys):
    for _ in range(2):
        VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    cli.main(["inspect", "unused_folders", str(tmp_path)])
    assert capsys.readouterr().out.count(f"{tmp_path}/data/") == 1


def test_evaluate_prints_metrics_for_saved_predictions(spark, tmp_path, capsys):
    rows = [(1, 0.9, "test"), (1, 0.4, "test"), (0, 0.4, "test"), (0, 1.0, "train")]
    predictions_df = create_literal_df(
        spark, rows, "label int, probability double, split string"
    )
    predictions_df.write.parquet(f"{tmp_path}/scored")
    cli.main(
        ["evaluate", "auc_exact", f"{tmp_path}/scored", "--where", "split = 'test'"]
    )
    assert "|0.75|" in capsys.readouterr().out


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in cli.BATCH_JOBS
        if name not in help_text or f"`{name}`" not in readme
    ] == []
