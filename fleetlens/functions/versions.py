"""Runtime version parsing, ordering and support status.

A version is one to four dot-separated numbers followed by an optional suffix
that is ignored. Versions compare as integer lists without padding, so
``9.7`` sorts before ``9.7.0``; Spark compares arrays the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_PATTERN = r"^([0-9]+(?:\.[0-9]+){0,3})"

# Support status of a runtime line, first match wins.
STATUS_NOT_IMPLEMENTED = "not_implemented"
STATUS_EXTENDED = "extended"
STATUS_END_OF_SUPPORT = "end_of_support"
STATUS_MAINTAINED = "maintained"
STATUS_UNMAINTAINED = "unmaintained"
STATUS_UNKNOWN = "unknown"


def version_parts(text: Column) -> Column:
    """array<int> of the leading numbers of a trimmed version text, NULL when unparsable."""
    lead = F.regexp_extract(F.trim(text), VERSION_PATTERN, 1)
    return F.when(
        lead != "",
        F.transform(F.split(lead, r"\."), lambda s: s.try_cast("int")),
    )


def version_at_least(text: Column, minimum: tuple[int, ...]) -> Column:
    """True when the version is at or above ``minimum``; NULL or unparsable gives false."""
    bound = F.array(*[F.lit(int(p)) for p in minimum])
    parts = version_parts(text)
    return F.coalesce(
        F.when(F.exists(parts, lambda p: p.isNull()), F.lit(False)).otherwise(parts >= bound),
        F.lit(False),
    )


def support_status(text: Column) -> Column:
    """Support status of a runtime version text."""
    parts = version_parts(text)
    major = F.element_at(parts, 1)
    minor = F.try_element_at(parts, F.lit(2))
    return (
        F.when(parts.isNull() | major.isNull(), F.lit(STATUS_UNKNOWN))
        .when(major < 6, F.lit(STATUS_NOT_IMPLEMENTED))
        .when((major == 8) & (minor == 24), F.lit(STATUS_EXTENDED))
        .when(major < 9, F.lit(STATUS_END_OF_SUPPORT))
        .when(
            ((major == 9) & (minor == 24)) | ((major == 10) & (minor == 24)) | (major == 11),
            F.lit(STATUS_MAINTAINED),
        )
        .otherwise(F.lit(STATUS_UNMAINTAINED))
    )
