"""Window clauses for SQL expressions.

Frequently used operators define their windows in SQL, so building an expression takes one JVM
call instead of dozens. That overhead is a significant part of a short job's runtime.
"""

from collections.abc import Sequence


def over(by: Sequence[str], order: Sequence[str]) -> str:
    """Build an OVER clause with partition columns ``by`` and sort expressions ``order``."""
    partition_clause = f"PARTITION BY {', '.join(by)} " if by else ""
    return f"OVER ({partition_clause}ORDER BY {', '.join(order)})"
