"""Building Spark SQL expression text.

Wide per-row logic (34 features, each with several candidates) is written as
SQL text and parsed once by Spark, instead of being assembled from thousands
of small Column objects, which keeps plan construction fast.
"""

from __future__ import annotations


def sql_str(s: str) -> str:
    """A Spark SQL string literal for ``s`` (quotes, backslashes and control
    characters escaped)."""
    out = []
    for ch in s:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 0x20 or ord(ch) > 0x7E:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def ident(name: str) -> str:
    """A back-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"
