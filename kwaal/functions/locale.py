"""Raw language code -> locale name, as the importers store it in metadata.lang."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Locale names for the language codes the sources deliver (the C library's
# locale alias table for these codes).
LOCALE_ALIASES = {
    "nl": "nl_NL.UTF-8",
    "en": "en_US.UTF-8",
    "de": "de_DE.UTF-8",
    "fr": "fr_FR.UTF-8",
    "es": "es_ES.UTF-8",
    "tr": "tr_TR.UTF-8",
    "pl": "pl_PL.UTF-8",
    "in": "id_ID.UTF-8",
    "ar": "ar_AA.UTF-8",
}


def locale_of(code: Column) -> Column:
    """Locale of a raw code: looked up lower-cased, else ``code + '.utf-8'``.

    A null code gives null. ``und`` (undetermined) becomes ``und.utf-8``.
    """
    table = F.create_map(*[F.lit(x) for kv in LOCALE_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(table, F.lower(code)), F.concat(code, F.lit(".utf-8")))


def language_of_locale(lang: Column) -> Column:
    """Language part of a locale: everything before the first '_' or '.'."""
    return F.regexp_extract(lang, r"^([^_.]*)", 1)
