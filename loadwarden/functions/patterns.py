"""LIKE-style wildcard matching for names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, lower

_ELEMENT_PATTERN = re.compile(r"\[(?P<negated>\^?)(?P<members>[^\]]*)\]|.", re.DOTALL)
_SET_MEMBER_PATTERN = re.compile(r"(.)(?:-(.))?", re.DOTALL)


def matches_pattern(
    name: Column | str, pattern: str, ignore_case: bool = True
) -> Column:
    """Check whether the entire name matches ``pattern``.

    ``%`` matches any string, ``_`` any single character, ``[a-cx]`` one character in the set and ``[^a-cx]`` one
    not in it. All other characters match literally.
    """
    name_col = col(name) if isinstance(name, str) else name
    if pattern == "%":
        return name_col.isNotNull()
    if ignore_case:
        name_col = lower(name_col)
        pattern = pattern.lower()
    if "[" not in pattern:
        return name_col.like(pattern.replace("\\", "\\\\"))
    return name_col.rlike(
        rf"(?s)\A{_ELEMENT_PATTERN.sub(_element_to_regex, pattern)}\z"
    )


def _element_to_regex(element: re.Match) -> str:
    if element["members"] is None:
        return {"%": ".*", "_": "."}.get(element[0]) or _escape_character(element[0])
    ranges = [
        (low, high or low)
        for low, high in _SET_MEMBER_PATTERN.findall(element["members"])
    ]
    members = "".join(
        f"{_escape_character(low)}-{_escape_character(high)}"
        for low, high in ranges
        if low <= high
    )
    if not members:
        return "." if element["negated"] else "(?!)"
    return f"[{element['negated']}{members}]"


def _escape_character(char: str) -> str:
    return rf"\x{{{ord(char):x}}}"
