import os

import pytest

from tests.llm.documents import odd_documents, make_edge_case_pages, write_input_tables


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case tables with extra columns whose names collide with the operators' own columns."""
    return write_input_tables(
        tmp_path_factory.mktemp("odd_documents"),
        odd_documents(),
        make_edge_case_pages(),
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("no_documents"), [], [])


@pytest.fixture(params=["odd_folder", "empty_folder", "typical_data"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def vocabularies() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
