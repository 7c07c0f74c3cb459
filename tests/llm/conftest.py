import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), documents=EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
