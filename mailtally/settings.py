"""CLI settings, loaded from ``MAILTALLY_*`` environment variables or an env file."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from mailtally.operators.contacts import CONTACT_COLUMNS, ColumnMapping

PREFIX = "MAILTALLY_"
_JDBC_PROPERTY = "JDBC_"


class SettingsError(ValueError):
    """Raised when a setting required by a command is missing, invalid or unreadable."""


@dataclass(frozen=True)
class Settings:
    """Settings keyed by unprefixed name. Values may be passwords, so ``repr`` omits them."""

    values: Mapping[str, str] = field(repr=False)

    @classmethod
    def load(
        cls, environment: Mapping[str, str], path: str | None = None
    ) -> "Settings":
        """Load the settings. Environment variables take precedence over values in the file."""
        variables = {**(_read_file(path) if path else {}), **environment}
        return cls(
            {
                name.removeprefix(PREFIX): value
                for name, value in variables.items()
                if name.startswith(PREFIX)
            }
        )

    def optional(self, name: str, default: str | None = None) -> str | None:
        """Return a setting, or ``default`` if it is unset or empty."""
        return self.values.get(name) or default

    def required(self, name: str) -> str:
        """Return a setting, raising ``SettingsError`` if it is unset or empty."""
        if value := self.optional(name):
            return value
        raise SettingsError(f"The setting {PREFIX}{name} is missing")

    def flag(self, name: str) -> bool:
        """Parse a boolean setting (``true`` or ``false``), defaulting to false if unset."""
        value = self.optional(name, "false").lower()
        if value not in ("true", "false"):
            raise SettingsError(f"The setting {PREFIX}{name} must be true or false")
        return value == "true"

    def column_mapping(self) -> ColumnMapping:
        """Build the source column mapping from the ``*_COLUMN`` and date parsing settings."""
        overrides = {
            column: self.values[name]
            for column in CONTACT_COLUMNS
            if (name := f"{column.upper()}_COLUMN") in self.values
        }
        overrides["lenient_dates"] = self.flag("LENIENT_DATES")
        if date_formats := self.optional("DATE_LAYOUTS"):
            return ColumnMapping(
                **overrides, date_layouts=tuple(date_formats.split("|"))
            )
        return ColumnMapping(**overrides)

    def jdbc_properties(self) -> dict[str, str]:
        """Return the JDBC connection properties, e.g. ``JDBC_USER`` becomes ``user``."""
        return {
            name.removeprefix(_JDBC_PROPERTY).lower(): value
            for name, value in self.values.items()
            if name.startswith(_JDBC_PROPERTY)
        }


def _read_file(path: str) -> dict[str, str]:
    try:
        lines = Path(path).read_text(encoding="utf-8").splitlines()
    except OSError as error:
        raise SettingsError(
            f"Cannot read the settings file {path}: {error.strerror}"
        ) from error
    variables = {}
    for line_number, line in enumerate(map(str.strip, lines), start=1):
        if not line or line.startswith("#"):
            continue
        name, separator, value = map(str.strip, line.partition("="))
        if not separator:
            raise SettingsError(
                f"Line {line_number} of {path} is not of the form NAME=value"
            )
        is_quoted = len(value) > 1 and value[0] == value[-1] and value[0] in "'\""
        variables[name] = value[1:-1] if is_quoted else value
    return variables
