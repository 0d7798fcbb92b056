import os

import pytest


def _folder_from_env(env_var: str) -> str:
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return os.environ[env_var]


@pytest.fixture(scope="session")
def corpus() -> str:
    """Return the directory of a 1,000-document sample corpus."""
    return os.path.join(_folder_from_env("TEST_DATA_DIR"), "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return _folder_from_env("TOKENIZER_DIR")
