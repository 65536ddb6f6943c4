"""Normalized match keys for manually entered names, emails and phone numbers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7

# Maps alternative country keys to their canonical key.
COUNTRY_ALIASES = {"united states": "usa", "u.s.a.": "usa"}

# Lowercase letters that Unicode decomposition leaves unchanged, and their ASCII equivalents.
_STROKED_LETTERS = "øđħłıŧ"
_PLAIN_LETTERS = "odhlit"


def is_non_empty(name: Column) -> Column:
    """Check that the name is neither null nor ``''``. Whitespace counts as non-empty."""
    return name.isNotNull() & (name != "")


def country_key(name: Column | str) -> Column:
    """Trim, NFC-normalize and lowercase a country name."""
    return F.lower(_normalize_unicode(F.trim(name), "compose"))


def aliased(key: Column | str, aliases: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``aliases`` by exact match, falling back to the key itself."""
    alias_map = F.create_map(
        *(F.lit(item) for pair in aliases.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(alias_map.cast("map<string, string>"), key), key)


def name_key(name: Column | str) -> Column:
    """Normalize a person's name to lowercase letters and digits, without accents or punctuation."""
    alphanumeric = F.regexp_replace(
        _normalize_unicode(F.lower(name), "decompose"), r"[^\p{L}\p{N}]", ""
    )
    return F.translate(alphanumeric, _STROKED_LETTERS, _PLAIN_LETTERS)


def email_key(email: Column) -> Column:
    """Trim and lowercase an email address, returning null if it has no ``@``."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def phone_key(phone: Column) -> Column:
    """Extract a phone number's digits, returning null if there are too few for a reliable key."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def _normalize_unicode(text: Column, method_name: str) -> Column:
    """Apply Unicode composition or decomposition using the ICU library bundled with Spark.

    Spark has no built-in function for this. ASCII text is already normalized and skips the call.
    """
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit(method_name), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), normalized).otherwise(text)
