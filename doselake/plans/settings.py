"""Configuration of the eight directories used by a load."""

import re
from dataclasses import dataclass
from pathlib import Path

from doselake.formats import LogKind

# Maps each setting to the properties file key used by existing installations.
PROPERTY_KEYS = {
    "source": "dataSource",
    "malfunction_table": "doserMalfunctionTableLocation",
    "config_table": "doserConfigTableLocation",
    "production_table": "productionTableLocation",
    "malfunction_reports": "baLogPath",
    "config_reports": "dosKonLogPath",
    "production_reports": "seamLogPath",
    "archive": "archivePath",
}

_PROPERTY_PATTERN = re.compile(
    r"^[ \t]*(\w+)[ \t]*[=: ][ \t]*(.*?)[ \t]*$", re.MULTILINE
)


@dataclass(frozen=True)
class LoadSettings:
    """Paths of the source directory, each log kind's table and reports, and the archive."""

    source: str
    malfunction_table: str
    config_table: str
    production_table: str
    malfunction_reports: str
    config_reports: str
    production_reports: str
    archive: str

    @classmethod
    def below(cls, root: str) -> "LoadSettings":
        """Create settings with the default directory layout under ``root``."""
        return cls(
            source=f"{root}/source",
            malfunction_table=f"{root}/tables/malfunction",
            config_table=f"{root}/tables/config",
            production_table=f"{root}/tables/production",
            malfunction_reports=f"{root}/reports/malfunction",
            config_reports=f"{root}/reports/config",
            production_reports=f"{root}/reports/production",
            archive=f"{root}/archive",
        )

    @classmethod
    def from_properties(cls, path: str | Path) -> "LoadSettings":
        """Read the settings from a file of ``key=value`` lines. All eight keys are required."""
        properties = dict(
            _PROPERTY_PATTERN.findall(Path(path).read_text(encoding="utf-8"))
        )
        missing = [key for key in PROPERTY_KEYS.values() if not properties.get(key)]
        if missing:
            raise ValueError(f"{path} does not set {', '.join(missing)}")
        unescaped = {
            key: re.sub(r"\\(\W)", r"\1", value) for key, value in properties.items()
        }
        return cls(**{name: unescaped[key] for name, key in PROPERTY_KEYS.items()})

    def table(self, kind: LogKind) -> str:
        """Return the table directory for a log kind."""
        return getattr(self, f"{kind.name}_table")

    def reports(self, kind: LogKind) -> str:
        """Return the report directory for a log kind."""
        return getattr(self, f"{kind.name}_reports")

    @property
    def journal(self) -> str:
        """Path of the load journal, a hidden directory in the archive that tracks progress."""
        return f"{self.archive}/_load_journal"
