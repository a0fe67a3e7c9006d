"""Store settings alongside results so that results computed with different settings are never mixed.

Settings propagate through column metadata, across every transformation, to the destination table or checkpoint.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from moodtide.support.folder import Folder

Settings = Mapping[str, int | float]

_METADATA_KEY = "moodtide.settings"
_SETTINGS_FILE = "_settings.json"


def alias_with_settings(column: Column, name: str, settings: Settings) -> Column:
    """Alias ``column`` and attach the settings it depends on as metadata."""
    return column.alias(name, metadata={_METADATA_KEY: dict(settings)})


def get_column_settings(df: DataFrame) -> Settings:
    """Return the settings stored in the column metadata of ``df``."""
    return {
        name: value
        for field in df.schema
        for name, value in field.metadata.get(_METADATA_KEY, {}).items()
    }


def require_settings(folder: Folder, settings: Settings) -> None:
    """Raise ``ValueError`` if the folder's stored settings conflict with ``settings``."""
    stored = (
        json.loads(folder.read_text(_SETTINGS_FILE))
        if folder.has(_SETTINGS_FILE)
        else {}
    )
    for name, value in settings.items():
        if stored.get(name, value) != value:
            raise ValueError(
                f"{folder.path} was made with a {name} of {stored[name]}, not {value}; use another folder"
            )


def pin_settings(folder: Folder, settings: Settings) -> None:
    """Validate the settings with ``require_settings``, and save them if the folder has none yet."""
    if settings:
        require_settings(folder, settings)
        folder.write_text(_SETTINGS_FILE, json.dumps(settings))
