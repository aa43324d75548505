"""Tests that the code examples in the ``sessionrank.llm`` README run successfully."""

import re
from pathlib import Path

from sessionrank import llm


def test_readme_examples_run(spark, tiny_dir, work_dir):
    examples = re.findall(
        r"```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    namespace = {"spark": spark}
    exec(
        "".join(examples)
        .replace('"data/', f'"{tiny_dir}/')
        .replace('"work/', f'"{work_dir}/'),
        namespace,
    )
    assert namespace["tokens"].first().n_tokens > 0
    assert {row.status for row in namespace["audit"].select("status").collect()} == {
        "intact"
    }
