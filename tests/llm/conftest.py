import pytest

from quitanda.llm.workspace import Workspace
from tests.llm.corpus import find_python_operators


@pytest.fixture
def stored_python_steps(monkeypatch):
    """Record the Python operators in the query plans of all intermediate tables stored during a test."""
    python_operators = []
    original_store = Workspace.store

    def store_spy(workspace, df):
        python_operators.extend(find_python_operators(df))
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", store_spy)
    return python_operators
