"""Reference SQL of the reports, for checking them against an independent engine.

Each ``<name>.sql`` states in plain SQL what the report of the same name returns,
over the tables registered as views under their names.  A file may embed another
report's SQL as ``{other_name}``; ``load`` expands it.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    """Names of every report that has reference SQL (shared parts start with '_')."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    """The reference SQL of a report, with embedded reports expanded."""
    text = (HERE / f"{name}.sql").read_text()

    def expand(match: re.Match) -> str:
        return "(" + load(match.group(1)) + ")"

    return re.sub(r"\{([a-z_]+)\}", expand, text).strip().rstrip(";")
