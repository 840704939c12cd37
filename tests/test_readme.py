"""Smoke test for the Python examples in the README."""

import re
from pathlib import Path

from tests.support import data_dir


def test_readme_python_examples_run(spark, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    code = "\n".join(re.findall(r"(?s)```python\n(.*?)```", readme))
    code = code.replace('"/data/', f'"{tmp_path}/')
    exec(code.replace(f"{tmp_path}/cubes", data_dir("sf0.001")), {})
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("Tabela 101", "Valor", "Kind (Código)", "n_failed")
    )
