"""Helpers for long test scenarios made up of many small jobs. Each scenario runs in its own session and directory."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

Scenario = Callable[[SparkSession, Path], None]


def parametrize_scenarios(scenarios: list[Scenario]) -> pytest.MarkDecorator:
    return pytest.mark.parametrize(
        "story", scenarios, ids=lambda scenario: scenario.__name__
    )
