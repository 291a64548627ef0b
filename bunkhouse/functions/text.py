"""Text column expressions: name and code comparison keys, limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names and sex codes compare under the Unicode root collation at primary
# strength: case and accents are ignored, spaces are not.
CASE_ACCENT_BLIND = "UNICODE_CI_AI"
BINARY = "UTF8_BINARY"


def name_key(name: Column, collation: str = CASE_ACCENT_BLIND) -> Column:
    """Grouping key under which room names that compare equal coincide."""
    return F.collate(name, collation)


def sex_key(sex: Column, collation: str = CASE_ACCENT_BLIND) -> Column:
    """Sex code without trailing spaces, compared ignoring case and accents."""
    return F.collate(F.rtrim(sex), collation)


def trimmed_length(text: Column) -> Column:
    """Length in code points after removing trailing spaces."""
    return F.char_length(F.rtrim(text))
