"""Check that the README examples run and that every job is documented."""

import re
from pathlib import Path

import pytest

from sessionrank.jobs import discover_jobs

README = (Path(__file__).parents[1] / "README.md").read_text()
EXAMPLES = re.findall(r"```python\n(.*?)```", README, re.DOTALL)


@pytest.mark.parametrize("example", EXAMPLES, ids=range(len(EXAMPLES)))
def test_readme_examples_run(spark, tiny_dir, work_dir, capsys, example):
    exec(
        example.replace('"data/', f'"{tiny_dir}/').replace('"work/', f'"{work_dir}/'),
        {"spark": spark},
    )
    assert "mrr" in capsys.readouterr().out


def test_readme_lists_every_job():
    assert [name for name in discover_jobs() if f"`{name}`" not in README] == []
