"""Text comparison, length and pattern rules of the library schema.

The library compares text case-insensitively and ignores trailing spaces, so
``fold`` (lower case, trailing spaces removed) is the key for uniqueness and
status tests.  Declared lengths count UTF-16 code units, so an emoji counts
two.  Title search follows the schema's LIKE dialect: ``%`` and ``_`` are
wildcards, ``[abc]``, ``[a-c]`` and ``[^a-c]`` are character classes and a
backslash is an ordinary character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The schema's email check: something, @, something, anything, a dot, something.
EMAIL_PATTERN = "%_@_%._%"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Lower case (Unicode) with trailing spaces removed."""
    return F.rtrim(F.lower(_c(c)))


def utf16_units(c: Column | str) -> Column:
    """Length in UTF-16 code units."""
    return F.octet_length(F.encode(_c(c), "UTF-16LE")) / F.lit(2)


def too_long(c: Column | str, limit: int) -> Column:
    """True when a non-null value exceeds ``limit`` UTF-16 code units, else false."""
    return F.coalesce(F.octet_length(F.encode(_c(c), "UTF-16LE")) > F.lit(2 * limit), F.lit(False))


def email_ok(c: Column | str) -> Column:
    """True for a null email or one matching the schema's pattern."""
    c = _c(c)
    return c.isNull() | c.like(EMAIL_PATTERN)


# SQL text that turns a search term into a Java regular expression which
# finds the term anywhere in a string, following the LIKE dialect above.
# Tokens: a bracket class, %, _, an unclosed [, or a run of plain characters.
# Plain runs are quoted with \Q..\E.  Inside classes, reversed ranges such as
# c-a hold no character and are dropped; \, [ and & are escaped.  A class
# left empty matches nothing (or, negated, any character).
LIKE_CONTAINS_REGEX_SQL = r"""concat('(?s)', array_join(transform(
  regexp_extract_all({term}, '(\\[[^\\]]+\\]|%|_|\\[|[^%_\\[]+)', 1),
  tok -> CASE
    WHEN tok = '%' THEN '.*'
    WHEN tok = '_' THEN '.'
    WHEN tok = '[' THEN '\\['
    WHEN tok = '[^]' THEN '\\^'
    WHEN startswith(tok, '[') THEN (
      CASE WHEN size(filter(regexp_extract_all(CASE WHEN substr(tok, 2, 1) = '^' THEN substr(tok, 3, length(tok) - 3) ELSE substr(tok, 2, length(tok) - 2) END, '(?s)(.-.|.)', 1), p -> NOT (length(p) = 3 AND substr(p, 1, 1) > substr(p, 3, 1)))) = 0 THEN (CASE WHEN substr(tok, 2, 1) = '^' THEN '.' ELSE '(?!)' END) ELSE concat('[', CASE WHEN substr(tok, 2, 1) = '^' THEN '^' ELSE '' END, regexp_replace(array_join(filter(regexp_extract_all(CASE WHEN substr(tok, 2, 1) = '^' THEN substr(tok, 3, length(tok) - 3) ELSE substr(tok, 2, length(tok) - 2) END, '(?s)(.-.|.)', 1), p -> NOT (length(p) = 3 AND substr(p, 1, 1) > substr(p, 3, 1))), ''), '([\\\\\\[&])', '\\\\$1'), ']') END)
    ELSE concat('\\Q', replace(tok, '\\E', '\\E\\\\E\\Q'), '\\E')
  END), ''))"""


def like_contains_regex_sql(term_sql: str) -> str:
    """SQL expression of the regex that finds ``term_sql`` (a SQL expression) in a string."""
    return LIKE_CONTAINS_REGEX_SQL.format(term=term_sql)


NO_MATCH = "(?!)"


def sql_string_literal(value: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def search_regex(spark, term: str | None) -> str | None:
    """The Java regex that finds ``term`` (lower-cased) anywhere in a string.

    The translation is the SQL expression above, evaluated once on a one-row
    relation, so the DataFrame and SQL forms of title search share one rule
    and the per-row filter works with a constant, precompiled pattern.
    """
    if term is None:
        return None
    expr = like_contains_regex_sql(f"lower({sql_string_literal(term)})")
    regex = spark.sql(f"SELECT {expr} AS r").first()["r"]
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(regex)
    except Exception:
        # A class with a reversed range such as [c-a] holds no character, so
        # no title can match the term.
        return NO_MATCH
    return regex


def with_title_match(df: DataFrame, title: str, term: str | None, out: str) -> DataFrame:
    """Add boolean column ``out``: does ``title`` contain ``term`` under the LIKE dialect?

    Case is ignored by lower-casing both sides.  A null term matches nothing
    and an empty term matches every non-null title.
    """
    regex = search_regex(df.sparkSession, term)
    if regex is None:
        return df.withColumn(out, F.lit(False))
    return df.withColumn(out, F.coalesce(F.lower(F.col(title)).rlike(regex), F.lit(False)))
