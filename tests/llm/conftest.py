import pytest


@pytest.fixture(scope="session")
def samples(data_root):
    return f"{data_root}/sf0.001"
