"""Quoting for user-supplied column names."""


def quote_identifier(name: str) -> str:
    """Quote a name so Spark parses it as one identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
