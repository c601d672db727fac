"""Country name and hot-spot label mappings. Each is also available as a SQL string for use in stored views."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, substring_index, translate, trim

# Maps download folder names to the country names used in the population lookup.
COUNTRY_ALIASES = {"United_States": "United States", "Russian_Federation": "Russia"}

# Maps the satellite product's type codes to labels.
HOT_SPOT_LABELS = {
    0: "presumed vegetation fire",
    1: "active volcano",
    2: "other static land source",
    3: "offshore",
}
UNKNOWN_LABEL = "unknown"
VEGETATION_FIRE = 0
STATIC_TYPES = (1, 2, 3)

TERRA, AQUA = SATELLITES = ("Terra", "Aqua")


def sql_string_literal(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def country_name_sql(
    country_col: str = "country", aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> str:
    """Build SQL that maps country names through `aliases`. Other names are unchanged, including underscores."""
    when_clauses = " ".join(
        f"WHEN {sql_string_literal(folder)} THEN {sql_string_literal(name)}"
        for folder, name in aliases.items()
    )
    return (
        f"CASE {country_col} {when_clauses} ELSE {country_col} END"
        if aliases
        else country_col
    )


def country_name(
    country_col: str = "country", aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> Column:
    """Map a download folder name to the country name used as the lookup key."""
    return expr(country_name_sql(country_col, aliases))


def get_country_folders(
    name: str, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> list[str]:
    """Return the download folders that map to a country name. Filtering on these allows predicate pushdown."""
    return [
        folder
        for folder in dict.fromkeys([name, *aliases])
        if aliases.get(folder, folder) == name
    ]


def hot_spot_label_sql(type_col: str = "type") -> str:
    """Build SQL that maps a type code to its label. Null, unmapped and malformed codes get `UNKNOWN_LABEL`."""
    when_clauses = " ".join(
        f"WHEN {code} THEN {sql_string_literal(label)}"
        for code, label in HOT_SPOT_LABELS.items()
    )
    return f"CASE try_cast({type_col} AS BIGINT) {when_clauses} ELSE {sql_string_literal(UNKNOWN_LABEL)} END"


def hot_spot_label(type_col: str = "type") -> Column:
    """Map a type code to its label."""
    return expr(hot_spot_label_sql(type_col))


def normalise_place_name(name_col: str) -> Column:
    """Strip a place name's parenthesised suffix, replace underscores with spaces, then trim and lowercase it."""
    return lower(trim(translate(substring_index(name_col, "(", 1), "_", " ")))
