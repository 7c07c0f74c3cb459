"""Verify that the example code in the README runs."""

import re
import shlex
from pathlib import Path

import pytest
from tests.small_delivery import write_delivery

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_python_example_runs(spark, tmp_path, capsys):
    write_delivery(tmp_path / "delivery")
    (example,) = re.findall(r"(?s)```python\n(.*?)```", README)
    exec(example.replace("/data/", f"{tmp_path}/"), {})
    assert "total_claims_count" in capsys.readouterr().out
