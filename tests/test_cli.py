"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import pytest

from lotcheck.cli import main
from tests import samples
from tests.compare import column

RUN_TIME_ARGS = ("--run-time", samples.EDGE_RUN_TIME.isoformat())


def test_run_time_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["validate", "in", "out"])
    assert "--run-time" in capsys.readouterr().err
