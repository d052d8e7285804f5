"""Reference SQL kept beside the operator and source modules, read by the tests
as independent checks of what a query returns."""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent.parent
_FOLDERS = ["operators", "sources", "plans", "streaming"]


def reference_sql(name: str) -> str:
    """Text of ``{name}.sql`` from the package folder that holds it; ``{other}`` in it stands for that query."""
    for folder in _FOLDERS:
        path = _PACKAGE / folder / f"{name}.sql"
        if path.exists():
            text = path.read_text(encoding="utf-8")
            return re.sub(r"\{([a-z_]+)\}", lambda m: f"({reference_sql(m[1])})", text)
    raise FileNotFoundError(f"no reference SQL named {name}")
