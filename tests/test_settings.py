"""Scale defaults are applied only where the launcher left a setting unset."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from crashlens.sources import settings
from crashlens.sources.sinks import shared_work_dir


def test_defaults_fill_only_unset_settings(spark):
    launched = spark.sparkContext.getConf()
    previous = {key: spark.conf.get(key, None) for key in settings.SCALE_DEFAULTS}
    try:
        applied = settings.apply_scale_defaults(spark)
        for key, value in settings.SCALE_DEFAULTS.items():
            if launched.contains(key):
                assert key not in applied
            else:
                assert applied[key] == value
                assert spark.conf.get(key) == value
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _session(master: str) -> SimpleNamespace:
    """A stand-in for a session without a checkpoint folder, made up for the test."""
    return SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master=master))


def test_work_folder_falls_back_only_on_one_machine():
    folder = shared_work_dir(_session("local[4]"))
    assert os.path.isdir(folder) and shared_work_dir(_session("local[4]")) == folder
    with pytest.raises(RuntimeError):
        shared_work_dir(_session("yarn"))
