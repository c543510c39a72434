"""String helpers for normalizing field names, mapping codes and formatting display names."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemicycle.functions import ColumnOrName, as_column

_PUNCTUATION = "[^a-z0-9]"


def normalize_name(name: str) -> str:
    """Lowercase a declared name and strip its punctuation, for comparison with `field_key`."""
    return re.sub(_PUNCTUATION, "", name.lower())


def field_key(name: ColumnOrName) -> Column:
    """Lowercase a source field name and strip its punctuation, so `Naam_NL` matches `naamNl`."""
    return F.regexp_replace(F.lower(name), _PUNCTUATION, "")


def recode(
    code: ColumnOrName,
    mapping: Mapping[str, str],
    default: str | None = None,
    *,
    by_prefix: bool = False,
) -> Column:
    """Map a code to a value by exact or prefix match, sensitive to case and whitespace."""
    code = as_column(code)
    matches = [
        F.when(code.startswith(key) if by_prefix else code == key, value)
        for key, value in mapping.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def display_name(
    first_name: ColumnOrName,
    initials: ColumnOrName,
    prefix: ColumnOrName,
    surname: ColumnOrName,
    fallback: ColumnOrName,
) -> Column:
    """Concatenate first name (or initials), prefix and surname, using `fallback` if empty."""
    full_name = F.trim(
        F.concat_ws(" ", F.coalesce(first_name, initials), prefix, surname)
    )
    return F.coalesce(F.nullif(full_name, F.lit("")), fallback)
