"""Pattern dialects used by rules, findings and search.

* SQL ``LIKE`` patterns: ``%`` is any text (newlines included), ``_`` is one
  character and nothing else is special - not even a backslash.  Spark's
  ``like`` treats its escape character as special, so the compiled form
  picks an escape character that does not occur in the pattern.
* POSIX basic regular expressions as ``grep`` reads them (web page rules),
  translated once on the driver into a Java regex evaluated by the JVM.
* Case-insensitive "contains" search with ``%``/``_`` wildcards.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPE_CANDIDATES = "\\!#~^\u0001\u0002\u0003"


def like(col: Column, pattern: str) -> Column:
    """Case-sensitive SQL LIKE where only ``%`` and ``_`` are special."""
    esc = next(c for c in _ESCAPE_CANDIDATES if c not in pattern)
    return F.like(col, F.lit(pattern), F.lit(esc))


def like_all(col: Column, patterns: list[str] | tuple[str, ...]) -> Column:
    out = None
    for p in patterns:
        cond = like(col, p)
        out = cond if out is None else (out & cond)
    return out


def ilike_contains(col: Column, term: str) -> Column:
    """``col ILIKE '%term%'``: case-insensitive (Unicode lower-casing) with
    ``%`` and ``_`` in the term acting as wildcards."""
    return like(F.lower(col), "%" + term.lower() + "%")


# POSIX character classes over ASCII; a line break is in none, as no match spans lines
_CLASSES = {
    "alnum": "a-zA-Z0-9", "alpha": "a-zA-Z", "blank": " \\t", "cntrl": "\\x00-\\x09\\x0b-\\x1f\\x7f",
    "digit": "0-9", "graph": "\\x21-\\x7e", "lower": "a-z", "print": "\\x20-\\x7e",
    "punct": "\\x21-\\x2f\\x3a-\\x40\\x5b-\\x60\\x7b-\\x7e", "space": " \\t\\r\\f\\x0b",
    "upper": "A-Z", "xdigit": "0-9A-Fa-f"}
_BRACKET = re.compile(r"\[(\^?)(\]?(?:\[:[a-z]+:\]|\[([.=]).*?\3\]|[^\]])*)\]", re.S)
_BRACKET_ITEM = re.compile(r"\[:([a-z]+):\]|\[([.=])(.*?)\2\]|(.)", re.S)
_INTERVAL = re.compile(r"\\\{(\d*)(,?)(\d*)\\\}")


def _bracket(negated: str, body: str) -> str:
    items = []
    for m in _BRACKET_ITEM.finditer(body):
        name, text = m[1], m[3] or m[4] or ""
        if name and name not in _CLASSES:
            raise ValueError(f"unknown character class [:{name}:]")
        items.append(_CLASSES[name] if name else "".join("\\" + c if c in "\\[]&^" else c for c in text))
    return f"[^{''.join(items)}\\n]" if negated else f"[{''.join(items)}]"


def bre_to_java(pattern: str) -> str:
    """Translate a POSIX basic regular expression to a Java regex body.

    ``.`` any character, ``*`` repetition, ``[...]`` sets with classes such
    as ``[:digit:]``, ``\\(...\\)`` groups, ``\\1`` what a group matched,
    ``\\{m,n\\}`` intervals, ``^``/``$`` anchors at the ends of the pattern or
    of a group; ``+ ? ( ) { } |`` are literal, and before any other character
    a backslash makes it literal.  Negated sets never match a newline, so no
    match can span two lines.
    """
    groups: list[list[str]] = [[]]  # what each open group holds so far, one entry per atom
    i, n = 0, len(pattern)
    while i < n:
        atoms, ch, two = groups[-1], pattern[i], pattern[i:i + 2]
        repeatable = bool(atoms) and atoms != ["^"]
        if two == "\\(":
            groups.append([])
            i += 2
        elif two == "\\)" and len(groups) > 1:
            groups.pop()
            groups[-1].append(f"({''.join(atoms)})")
            i += 2
        elif repeatable and (m := _INTERVAL.match(pattern, i)) and (m[1] or m[3]):
            atoms[-1] = f"(?:{atoms[-1]}{{{m[1] or 0}{m[2]}{m[3]}}})"
            i = m.end()
        elif ch == "\\" and i + 1 < n:
            atoms.append(f"(?:{two})" if two[1] in "123456789" else re.escape(two[1]) if two[1] != " " else " ")
            i += 2
        elif ch == "[" and (m := _BRACKET.match(pattern, i)):
            atoms.append(_bracket(m[1], m[2]))
            i = m.end()
        else:
            if ch == "*" and repeatable:
                if not atoms[-1].endswith("*)"):  # repeating a repetition adds nothing
                    atoms[-1] = f"(?:{atoms[-1]}*)"
            elif ch == "." or (ch == "^" and not atoms) or \
                    (ch == "$" and (i == n - 1 or (len(groups) > 1 and pattern.startswith("\\)", i + 1)))):
                atoms.append(ch)
            else:
                atoms.append(ch if ch == " " else re.escape(ch))
            i += 1
    if len(groups) > 1:
        raise ValueError(f"unclosed group in {pattern!r}")
    return "".join(groups[0])


def grep_line_regex(pattern: str) -> str:
    """Java regex that finds a basic-regex match inside any single line of a
    text: case-insensitive with Unicode folding, ``^``/``$`` at line ends,
    and only ``\\n`` counted as a line break (``.`` never crosses it)."""
    return "(?idmu)" + bre_to_java(pattern)
