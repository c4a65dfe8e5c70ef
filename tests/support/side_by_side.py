"""Helpers for concurrently running tests that share only the cluster, since their small jobs leave most cores idle."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest


def _get_parameters(item: pytest.Function) -> dict[str, object]:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _get_fixture_names(item: pytest.Function) -> set[str]:
    return (
        inspect.signature(item.function).parameters.keys()
        - _get_parameters(item).keys()
    )
