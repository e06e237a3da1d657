import pytest

from tenorbook.llm import plans
from tenorbook.llm.__main__ import main
from tests.helpers import rows


def test_runs_plan_with_parameters_and_overwrites_previous_output(
    spark, sample_book, outputs
):
    command = ["nearest_vectors", "--data", sample_book, "--output", outputs.location]
    main(command)
    main([*command, "--set", "k=2", "--set", "every=100"])
    assert rows(outputs.read("nearest_vectors")) == rows(
        plans.nearest_vectors(spark, sample_book, every=100, k=2)
    )


def test_help_describes_plans_and_omits_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        plans.page_articles.__doc__ in help_text and "rotating_weights" not in help_text
    )


def test_rejects_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["nearest_vectors", "--data", "unused", "--set", "depth=2"])
    assert "it has: every, k" in capsys.readouterr().err
