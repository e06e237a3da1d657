import pytest

from tenorbook.llm import corpus


@pytest.fixture
def physical_plans(monkeypatch):
    """Return a function that concatenates the physical plans of a result and all DataFrames materialised in the test."""
    materialised_dfs = []
    materialise = corpus.materialise
    monkeypatch.setattr(
        corpus, "materialise", lambda df: materialised_dfs.append(df) or materialise(df)
    )
    return lambda result: "\n".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*materialised_dfs, result)
    )
