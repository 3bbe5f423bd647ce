import json
from datetime import date
from pathlib import Path

import pytest

from quilltally.catalog import JOBS
from quilltally.cli import build_parser, main
from quilltally.sources.database import Database
from tests import week
from tests.support import collect_sorted_rows, write_source

TODAY = date(2030, 5, 6)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return str(write_source(tmp_path_factory.mktemp("week"), **week.INPUT_TABLES))


def test_cli_runs_streaming_job_and_writes_output(spark, source, store, new_folder):
    output = str(new_folder())
    options = ["--store", store.folder, "--files-per-batch", "1", "--output", output]
    main(["daily_job_counters_stream", "--source", source, *options])
    assert collect_sorted_rows(
        spark.read.parquet(output).selectExpr("sum(jobs_started)")
    ) == [(14,)]


def test_scheduled_run_dates_default_to_today():
    options = build_parser(TODAY).parse_args(
        ["scheduled_reports", "--source=in", "--store=out"]
    )
    assert (options.first, options.last, options.commit_after) == (TODAY, TODAY, ())


def test_loads_database_settings_from_file(tmp_path):
    settings = {
        "url": "jdbc:example:platform",
        "table_names": {"doc_pages": "pages"},
        "pieces": 32,
    }
    settings_file = tmp_path / "database.json"
    settings_file.write_text(json.dumps(settings))
    options = build_parser(TODAY).parse_args(
        ["job_counters", "--database", str(settings_file)]
    )
    assert options.source == Database(**settings)


def test_help_prints_usage_for_every_job(capsys):
    parser = build_parser(TODAY)
    for args in ([], *([name] for name in JOBS)):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0
        assert "usage: quilltally" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
