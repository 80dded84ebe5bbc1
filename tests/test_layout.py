"""The library and its tests stand alone: they never import the entry module or the check scripts."""

from __future__ import annotations

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parent.parent
FORBIDDEN = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.MULTILINE)


def test_no_imports_of_entry_or_checks():
    offenders = [
        str(p.relative_to(ROOT))
        for folder in ("tasteprint", "tests")
        for p in (ROOT / folder).rglob("*.py")
        if FORBIDDEN.search(p.read_text())
    ]
    assert offenders == []


def test_library_names_no_data_folder():
    offenders = [
        str(p.relative_to(ROOT)) for p in (ROOT / "tasteprint").rglob("*.py") if "/root/testdata" in p.read_text()
    ]
    assert offenders == []
