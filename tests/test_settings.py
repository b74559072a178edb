"""Tests for settings and the shared scratch directory for intermediate results."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tickwarden.session import run_concurrently
from tickwarden.settings import DEFAULTS, Settings
from tickwarden.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    ensure_scratch_dir,
    get_scratch_dir,
    short_lived_workspaces,
)


def test_override_parses_string_values():
    settings = DEFAULTS.override(
        {"vwap_window": "5", "alert_threshold": 0.8, "fail_on_error": "False"}
    )
    assert settings == Settings(vwap_window=5, alert_threshold=0.8, fail_on_error=False)


@pytest.mark.parametrize(
    "values",
    [{"vwap": 5}, {"vwap_window": "2.5"}, {"rapid_count": 0}, {"fail_on_error": "no"}],
)
def test_invalid_override_raises_with_setting_name(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        DEFAULTS.override(values)


def test_materialize_writes_to_session_scratch_dir(spark):
    assert all(
        get_scratch_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_scratch_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_cluster_without_scratch_dir_uses_fallback():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    ensure_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "lake/scratch")
    assert checkpoint_dirs == ["lake/scratch"]


def test_only_short_lived_workspaces_are_deleted_on_context_exit(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_workspaces():
        temp_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert temp_file.exists()
    assert not temp_file.exists()
    assert retained_df.count() == 3


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
