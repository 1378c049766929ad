import pytest

from strongroom.llm.lookups import BROADCAST_ENTRIES, HOT_KEY_DOCUMENTS
from tests.llm.corpus import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture
def large_plans(large_plans, configure):
    configure(BROADCAST_ENTRIES.name, -1)
    configure(HOT_KEY_DOCUMENTS.name, 8)


@pytest.fixture(params=["small", "large"])
def either_plan(request, configure):
    """Run a test with both the default query plans and those for large lookups and hot keys."""
    if request.param == "large":
        request.getfixturevalue("large_plans")
