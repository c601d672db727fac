"""Country alias configuration, shared by all jobs that build a warehouse's fact table."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from embergrid.functions.names import COUNTRY_ALIASES
from embergrid.sources.catalog import get_storage_folder

_ALIASES_SETTING = "country_aliases"


def read_aliases(spark: SparkSession, database: str) -> dict[str, str]:
    """Return the latest saved mapping of download folder names to lookup names, or the defaults if none exists."""
    folder = get_storage_folder(spark, database, _ALIASES_SETTING)
    versions = folder.glob("*.json")
    return (
        json.loads(folder.read_text(versions[-1]))
        if versions
        else dict(COUNTRY_ALIASES)
    )


def save_aliases(
    spark: SparkSession, database: str, aliases: Mapping[str, str]
) -> None:
    """Save a new version of the aliases for subsequent jobs. Earlier versions are retained as history."""
    folder = get_storage_folder(spark, database, _ALIASES_SETTING)
    version = (
        max(
            (int(name.removesuffix(".json")) for name in folder.glob("*.json")),
            default=0,
        )
        + 1
    )
    folder.write_text(
        f"{version:06d}.json", json.dumps(dict(aliases), ensure_ascii=False, indent=2)
    )
