"""String predicates and extractors over raw text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email: Column | str) -> Column:
    """Text between the first '@' and the next '@' (or the end); '' without an '@'."""
    return F.split_part(_col(email), F.lit("@"), F.lit(2))


def not_staff_email(email: Column | str, domain: str) -> Column:
    """True for a known e-mail that does not end with '@' + domain (exact, case-sensitive).

    A null e-mail gives false, so the row is dropped by a filter.
    """
    e = _col(email)
    return e.isNotNull() & ~e.endswith("@" + domain)


def json_text(s: Column | str, key: str) -> Column:
    """Value of a top-level JSON key as JSON text: '' when absent, or when ``s`` is not one JSON object.

    Text values keep their quotes.  The parser ignores what follows a value, so the text is read as
    the first of two array items.  The second is a hash of the text, which is found in its place only
    if nothing but the object stands before it.
    """
    text = F.when(_col(s).rlike(r"^\s*\{"), _col(s))
    check = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), check.cast("string"), F.lit("]")))
    single = F.try_variant_get(pair, "$[1]", "bigint") == check
    value = F.when(single, F.to_json(F.try_variant_get(pair, f"$[0].{key}", "variant")))
    return F.coalesce(value, F.lit(""))


def quoted_token(s: Column | str, token: str) -> Column:
    """True when ``s`` contains ``token`` wrapped in double quotes (case-sensitive)."""
    return F.coalesce(_col(s).contains(f'"{token}"'), F.lit(False))
