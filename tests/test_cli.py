from pathlib import Path

import pytest

from tallyloom.catalog import QUERIES
from tallyloom.cli import COMMANDS, main
from tests.support import collect_sorted_tuples


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in COMMANDS)


def test_options_are_passed_to_query(spark, awkward_dir, tmp_path):
    options = [
        "--event-date",
        "2019-05-18",
        "--windows",
        "3",
        "--save",
        f"{tmp_path}/result",
    ]
    main(["event_impact_by_year", awkward_dir, *options])
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/result"))[0] == (
        2019,
        3,
        5,
        -5,
        -10,
        -200,
    )


def test_results_are_printed_unless_saved(spark, awkward_dir, capsys):
    main(["top_dishes", awkward_dir, "--count", "1"])
    assert "69999" in capsys.readouterr().out


def test_refresh_with_failed_tables_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="could not be built"):
        main(
            ["refresh_tables", f"{tmp_path}/nothing", "--output-dir", f"{tmp_path}/out"]
        )


def test_docs_list_every_query_with_its_summary():
    documentation = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in documentation
