"""Quoting helpers for building SQL strings."""


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> str:
    """Escape and quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
