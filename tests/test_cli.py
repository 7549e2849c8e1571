"""Tests for the command-line interface."""

import pytest

from nextshelf.cli import JOBS, build_parser, main
from tests.support import assert_matches_definition


def test_options_match_job_parameters():
    parser = build_parser()
    assert all(job.__name__ in parser.format_help() for job in JOBS)
    options = parser.parse_args(
        "map_cells_top_ten --source in --output out --zooms 2 20".split()
    )
    assert (options.source, options.output, options.zooms) == ("in", "out", [2, 20])
    with pytest.raises(SystemExit):
        parser.parse_args("suggest_refresh --source in".split())


def test_process_step_succeeds_only_after_prepare(
    spark, small_source, tmp_path, capsys
):
    path_args = ["--source", small_source, "--output", str(tmp_path / "output")]
    with pytest.raises(SystemExit, match="no finished table"):
        main(["suggest_process", *path_args])
    main(["suggest_prepare", *path_args])
    capsys.readouterr()
    main(["suggest_process", *path_args, "--result", str(tmp_path / "result")])
    assert_matches_definition(
        spark.read.parquet(capsys.readouterr().out.strip()), small_source, "suggestions"
    )


def test_failed_check_exits_with_error(spark, empty_source, tmp_path):
    with pytest.raises(SystemExit, match="non_empty"):
        main(["suggest_refresh", "--source", empty_source, "--output", str(tmp_path)])
