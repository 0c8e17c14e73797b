"""Deterministic surrogate keys and address identities.

A generated key is the first 15 hex digits (60 bits) of SHA-256 over
``namespace:value`` with bit 62 set, so it is positive, fits a signed long and
never collides with small seed keys.  Reruns produce the same keys, which makes
retried loads converge.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bit 62, added to every generated key.
GENERATED_KEY_BASE = 1 << 62

# Address parts that make up a geography identity, in identity order.
IDENTITY_PARTS: tuple[str, ...] = ("country", "region", "city", "postal_code", "address")

# Placeholder (a private-use character) that keeps the dotless i through upper-casing.
_DOTLESS_I = "ı"
_PLACEHOLDER = "\ue000"


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def generated_key_sql(namespace: str, value_sql: str) -> str:
    """SQL for ``sha256(namespace + ':' + value)``'s first 15 hex digits plus 2^62."""
    digest = f"sha2(concat({_sql_text(namespace + ':')}, {value_sql}), 256)"
    return f"(CAST(conv(substring({digest}, 1, 15), 16, 10) AS BIGINT) + {GENERATED_KEY_BASE})"


def generated_key(namespace: str, value_sql: str) -> Column:
    """The generated key of a value given as a SQL expression (a column name, say)."""
    return F.expr(generated_key_sql(namespace, value_sql))


def strip_unicode_sql(x: str) -> str:
    """Remove leading and trailing Unicode white space, tabs included."""
    return f"regexp_replace({x}, {_sql_text(r'(?U)^\s+|\s+$')}, '')"


def case_fold_sql(x: str) -> str:
    """Full Unicode case folding for comparisons (``ß`` folds to ``ss``).

    Lower, upper, lower again expands ``ß`` and other special cases; the dotless
    ``ı`` has no folding and is shielded from upper-casing, and the final sigma is
    mapped to the ordinary one.  Restoring the shielded letter between the upper
    and the final lower also keeps the optimizer from collapsing the pair.
    """
    shielded = f"replace(lower({x}), {_sql_text(_DOTLESS_I)}, {_sql_text(_PLACEHOLDER)})"
    restored = f"replace(upper({shielded}), {_sql_text(_PLACEHOLDER)}, {_sql_text(_DOTLESS_I)})"
    return f"replace(lower({restored}), 'ς', 'σ')"


def normalized_part_sql(x: str) -> str:
    """NULL as empty text, outer white space stripped, case folded."""
    return case_fold_sql(strip_unicode_sql(f"coalesce({x}, '')"))


def identity_sql(parts: list[str]) -> str:
    """Normalized parts joined with '|'; a '|' inside a part is written '\\|'."""
    escaped = [f"replace({normalized_part_sql(p)}, '|', {_sql_text(chr(92) + '|')})" for p in parts]
    return f"concat_ws('|', {', '.join(escaped)})"


def identity(parts: list[str]) -> Column:
    """The address identity of the named part columns, in identity order."""
    return F.expr(identity_sql([f"`{p}`" for p in parts]))


def geography_key(identity_column: str = "identity") -> Column:
    """The generated key of a geography identity column."""
    return generated_key("geography", f"`{identity_column}`")
