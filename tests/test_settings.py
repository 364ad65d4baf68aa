"""Tests for the settings, the CLI and their documentation."""

from pathlib import Path

import pytest

from brandwise import cli
from brandwise.config import EvaluationRules, ModelParams, PreparationRules, Settings
from brandwise.queries.index import discover_queries, get_query_summary
from tests.support import collect_rows, sql_rows

REPOSITORY = Path(__file__).parents[1]


@pytest.mark.parametrize(
    ("settings", "values"),
    [
        (ModelParams, {"reg_lambda": 0}),
        (ModelParams, {"rank": 0}),
        (EvaluationRules, {"cutoffs": (5, 5)}),
        (EvaluationRules, {"cutoffs": ()}),
        (PreparationRules, {"id_feeds": ("cash",)}),
    ],
)
def test_invalid_settings_are_rejected(settings, values):
    with pytest.raises(ValueError):
        settings(**values)


def test_unknown_setting_is_reported_before_any_job_starts(tmp_path, capsys):
    (tmp_path / "settings.toml").write_text("[model]\nrnak = 8\n")
    with pytest.raises(SystemExit):
        cli.main(["run", str(tmp_path / "settings.toml")])
    assert "rnak" in capsys.readouterr().err


def test_cli_lists_every_query_with_its_summary(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 80 and all(line.endswith(".") for line in lines)


def test_example_settings_match_defaults():
    example = Settings.from_toml(
        (REPOSITORY / "examples" / "settings.toml").read_text(encoding="utf-8")
    )
    assert example == Settings(example.feeds, example.allow_list, example.workspace)


def test_query_docs_are_up_to_date():
    lines = (
        (REPOSITORY / "docs" / "queries.md").read_text(encoding="utf-8").splitlines()
    )
    assert [
        name
        for name, query in discover_queries().items()
        if f"| `{name}` | {get_query_summary(query)} |" not in lines
    ] == []


def test_cli_runs_query_by_name(spark, small_tables, tmp_path):
    cli.main(
        [
            "query",
            "feed_overlap_by_brand",
            small_tables,
            "--output",
            str(tmp_path / "overlap"),
        ]
    )
    brands = collect_rows(spark.read.parquet(str(tmp_path / "overlap")).select("brand"))
    valid_brands_sql = "SELECT brand FROM debit_txns WHERE party_id IS NOT NULL AND brand IS NOT NULL AND isfinite(txn)"
    assert set(sql_rows(valid_brands_sql, small_tables)) <= set(brands)
