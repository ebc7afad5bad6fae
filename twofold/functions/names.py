"""Map unsafe or conflicting column names to internal aliases and back."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from urllib.parse import quote, unquote

# Columns that jobs add alongside the features. Other internal columns start with an underscore.
RESERVED_NAMES = (
    "split row_id label problem fold draw_no output score prediction".split()
)

_ALIAS_PREFIX = "column#"


def to_internal_names(
    names: Iterable[str], preserved: Collection[str] = ()
) -> list[str]:
    """Replace conflicting ``names`` with aliases, leaving those in ``preserved`` unchanged.

    Spark resolves names case-insensitively and expands ``${...}``, and jobs reserve some names.
    """
    used_names = {"", *RESERVED_NAMES, *(name.lower() for name in preserved)}
    columns = []
    for index, name in enumerate(names):
        needs_alias = (
            name.lower() in used_names
            or name.startswith(("_", _ALIAS_PREFIX))
            or "${" in name
        )
        columns.append(
            f"{_ALIAS_PREFIX}{index}:{quote(name)}"
            if needs_alias and name not in preserved
            else name
        )
        used_names.add(name.lower())
    return columns


def to_original_name(column: str) -> str:
    """Return the original, user-supplied name of an internal column."""
    alias_match = re.fullmatch(rf"{_ALIAS_PREFIX}\d+:(.*)", column)
    return unquote(alias_match[1]) if alias_match else column
