"""The command line runs a named job over a folder of tables."""

from __future__ import annotations

import pytest

from pairclass.__main__ import find_job


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
