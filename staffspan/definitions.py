"""Reference SQL for validating query results with DuckDB.

Statements live in each package's ``sql`` directory. They are written for clarity rather than scale
and share no logic with the Spark code. A ``$name`` placeholder expands to the named statement.
"""

from pathlib import Path
from string import Template

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Sketches, samples and models do not."""
    return name in _FILES


def get_definition(name: str) -> str:
    """Return the expanded DuckDB SQL for ``name``. Expects views named after the input tables."""
    template = Template(_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{get_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
