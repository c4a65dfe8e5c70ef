from __future__ import annotations

import os

import pytest

from tests.support.rows import read_rows


@pytest.fixture(scope="session")
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> list[tuple[int, str | None]]:
    return [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
