"""Semantic versions as sortable Spark structs, built from native expressions.

A version ``MAJOR.MINOR.PATCH[-pre][+build]`` (optional leading ``v``) maps to

    struct(major, minor, patch, is_release, pre: array<struct<is_alpha, length, text>>)

whose natural struct ordering is semantic-version precedence: a pre-release
sorts below its release, numeric identifiers compare as numbers and sort
before alphanumeric ones, and a longer identifier list wins when one is a
prefix of the other. Numbers may be of any length: each is kept as its digits
without leading zeros, after their count. Build metadata is ignored. The key is null when the text
does not parse, so comparisons and ``max_by`` stay inside generated code with
no Python in the loop.

Two grammars are used: *strict* (three parts required; ``1.0`` is not a
version) for update checks and range resolution, and *loose* (missing minor or
patch count as 0) for ordering repository index entries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"(\d+)"
_PRE = r"(?:-([0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*))?"
_BUILD = r"(?:\+[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*)?"

STRICT_PATTERN = rf"^v?{_NUM}\.{_NUM}\.{_NUM}{_PRE}{_BUILD}$"
LOOSE_PATTERN = rf"^v?{_NUM}(?:\.{_NUM})?(?:\.{_NUM})?{_PRE}{_BUILD}$"


def number_key(digits: Column) -> Column:
    """A number of any length as a struct that sorts like it; '' is 0."""
    plain = F.regexp_replace(F.concat(F.lit("0"), digits), r"^0+(?=\d)", "")
    return F.struct(F.length(plain).alias("length"), plain.alias("text"))


def next_number(digits: Column) -> Column:
    """The digits of a number plus one."""
    padded = F.concat(F.lit("0"), digits)
    nines = F.length(F.regexp_extract(padded, "9*$", 0))
    head = F.length(padded) - nines
    return F.concat(padded.substr(F.lit(1), head - 1), (padded.substr(head, F.lit(1)).cast("int") + 1).cast("string"), F.repeat(F.lit("0"), nines))


def _pre_identifiers(pre: Column) -> Column:
    ids = F.when(pre == "", F.array().cast("array<string>")).otherwise(F.split(pre, r"\."))

    def identifier(s: Column) -> Column:
        number, key = s.rlike(r"^\d+$"), number_key(s)
        return F.struct(
            (~number).alias("is_alpha"),
            F.when(number, key["length"]).otherwise(F.lit(0)).alias("length"),
            F.when(number, key["text"]).otherwise(s).alias("text"),
        )

    return F.transform(ids, identifier)


def semver_key(version: Column | str, loose: bool = False) -> Column:
    """Sortable key of a version string; null when it does not parse."""
    v = F.trim(F.col(version) if isinstance(version, str) else version)
    pattern = LOOSE_PATTERN if loose else STRICT_PATTERN
    pre = F.regexp_extract(v, pattern, 4)
    parts = [number_key(F.regexp_extract(v, pattern, i)).alias(name) for i, name in enumerate(("major", "minor", "patch"), 1)]
    key = F.struct(*parts, (pre == "").cast("int").alias("is_release"), _pre_identifiers(pre).alias("pre"))
    return F.when(v.isNotNull() & v.rlike(pattern), key)


def is_semver(version: Column | str, loose: bool = False) -> Column:
    v = F.trim(F.col(version) if isinstance(version, str) else version)
    return F.coalesce(v.rlike(LOOSE_PATTERN if loose else STRICT_PATTERN), F.lit(False))
