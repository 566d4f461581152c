"""The README's operator index points at functions that exist."""

import importlib
import pathlib
import re


def test_operator_index_entries_resolve():
    readme = (pathlib.Path(__file__).resolve().parents[1] / "README.md").read_text()
    index = readme[readme.index("## Operator index"):readme.index("## What is not built")]
    refs = re.findall(r"(?:sources|sinks|functions|operators|streaming|plans)\.[a-z_]+\.[A-Za-z_]+", index)
    assert len(refs) > 80
    missing = []
    for ref in refs:
        module, name = ref.rsplit(".", 1)
        if not hasattr(importlib.import_module(f"rivulet.{module}"), name):
            missing.append(ref)
    assert missing == []
