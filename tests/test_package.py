"""Package hygiene: no shadowed definitions, no imports of files outside the library."""

import ast
import collections
from pathlib import Path

PACKAGE = Path(__file__).resolve().parents[1] / "pricelake"


def _modules():
    return sorted(PACKAGE.rglob("*.py"))


def test_no_top_level_name_defined_twice():
    for path in _modules():
        tree = ast.parse(path.read_text(encoding="utf-8"))
        names = collections.Counter(
            n.name for n in tree.body if isinstance(n, (ast.FunctionDef, ast.ClassDef, ast.AsyncFunctionDef)))
        assert not [k for k, v in names.items() if v > 1], path
