import pytest

from loadbay.llm.queries import secret_model
from loadbay.llm.tables import DOCUMENTS, LABELS, PAGES
from tests.support import SourceLocation


@pytest.fixture(scope="session")
def small_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    location = SourceLocation(tmp_path_factory.mktemp("empty_corpus"))
    for table in (DOCUMENTS, LABELS, PAGES):
        location.deliver(table, [])
    return location.path


@pytest.fixture(scope="session")
def starter_model(spark):
    return secret_model(spark)
