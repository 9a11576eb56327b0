"""Steps of the batch job that do not need each other run at the same time."""

from __future__ import annotations

import os
import threading

import pytest

from deliverlens import job
from deliverlens.session import side_by_side


def meeting(monkeypatch, module, names, parties):
    """Let the calls of the named functions go on only when ``parties`` of them have begun."""
    all_begun = threading.Barrier(parties, timeout=120)

    def wait_before(function):
        def call(*args, **kwargs):
            all_begun.wait()
            return function(*args, **kwargs)
        return call

    for name in names:
        monkeypatch.setattr(module, name, wait_before(getattr(module, name)))


def test_a_step_that_fails_beside_others_raises_its_error(spark):
    assert side_by_side(spark, [lambda: spark.range(3).count(), lambda: "done"]) == [3, "done"]
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, [lambda: spark.range(3).count(), lambda: 1 / 0])
