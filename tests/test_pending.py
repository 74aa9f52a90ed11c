"""The agenda holds every open request once, each queue in order and at its own pace."""

from __future__ import annotations

import os

import pytest

from quarry.plans import pending


def test_an_empty_agenda(spark):
    nothing = spark.createDataFrame([], "service STRING, url STRING")
    assert pending.queued(nothing, pending.PAUSES).count() == 0
