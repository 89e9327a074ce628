"""Tests for the command-line interface."""

import pandas as pd
import pytest

from driftscope.cli import main


def test_passes_flags_to_job_and_saves_result(spark, awkward, tmp_path):
    table_args = [
        "--score-log",
        f"{awkward}/score_log.parquet",
        "--known-events",
        f"{awkward}/known_events.parquet",
    ]
    main(
        [
            "threshold_backtest",
            *table_args,
            "--baselines",
            "2",
            "4",
            "--multipliers",
            "1",
            "--save",
            f"{tmp_path}/rated",
        ],
        spark,
    )
    assert pd.read_parquet(tmp_path / "rated")[
        ["baseline_size", "multiplier"]
    ].to_numpy().tolist() == [[2, 1], [4, 1]]


def test_accepts_stream_options_as_flags(spark, awkward, tmp_path, capsys):
    main(
        [
            "stream_ingest",
            "--data",
            awkward,
            "--topic",
            "other",
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    assert "msg_offset" in capsys.readouterr().out
    assert len(pd.read_parquet(tmp_path / "stream_ingest")) == 3


def test_rejects_unknown_flag(capsys):
    with pytest.raises(SystemExit):
        main(["corpus_profile", "--axes", "3"])
    assert "--axes" in capsys.readouterr().err
