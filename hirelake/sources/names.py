"""Names and text as Spark SQL writes them."""

from __future__ import annotations


def quote(part: str) -> str:
    """A name part quoted for Spark SQL."""
    return "`" + part.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """``text`` as a string literal for Spark SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
