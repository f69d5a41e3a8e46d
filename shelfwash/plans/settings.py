"""Load configuration: source paths, CSV dialects and cleaning rules."""

import posixpath
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from shelfwash.functions import places
from shelfwash.functions.encoding import CORRECTED_TITLE_RULES, TITLE_RULES, Rule
from shelfwash.sources.csv_files import DEFAULT_DIALECT, CsvDialect

# Default name of each source within a raw folder. It can be a single file or a folder of files.
RAW_FILES = {"books": "Books.csv", "users": "Users.csv", "ratings": "Ratings.csv"}

NAMED_TITLE_RULES = {"standard": TITLE_RULES, "corrected": CORRECTED_TITLE_RULES}


@dataclass(frozen=True)
class SourceConfig:
    """Input path, staging path and CSV dialect for one source."""

    path: str
    staging: str
    dialect: CsvDialect = DEFAULT_DIALECT


@dataclass(frozen=True)
class CleaningConfig:
    """Options for title cleaning, shifted-row repair and location normalization."""

    title_rules: Sequence[Rule] = TITLE_RULES
    realign_urls: bool = False
    noise_words: Sequence[str] = places.PLACEHOLDER_TOKENS
    abbreviations: Sequence[str] = places.ABBREVIATIONS


@dataclass(frozen=True)
class Settings:
    """Source and cleaning configuration for one run over `books`, `users` and `ratings`."""

    sources: Mapping[str, SourceConfig]
    cleaning: CleaningConfig = field(default_factory=CleaningConfig)

    @classmethod
    def for_folders(cls, raw_folder: str, staging_folder: str) -> "Settings":
        """Return the default settings for a raw folder containing the `RAW_FILES`."""
        return cls.from_toml("", raw_folder, staging_folder)

    @classmethod
    def from_toml(
        cls, text: str, raw_folder: str | None = None, staging_folder: str | None = None
    ) -> "Settings":
        """Parse settings from TOML with one optional table per source and one for `cleaning`.

        An omitted path falls back to the source's default location in the given folder.
        """
        config = tomllib.loads(text)
        if unknown_keys := config.keys() - {*RAW_FILES, "cleaning"}:
            raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")

        def parse_source_config(name: str) -> SourceConfig:
            options = dict(config.get(name, {}))
            path = options.pop(
                "path", raw_folder and posixpath.join(raw_folder, RAW_FILES[name])
            )
            default_staging_path = staging_folder and posixpath.join(
                staging_folder, name
            )
            staging_path = options.pop("staging", default_staging_path)
            if not (path and staging_path):
                raise ValueError(
                    f"The {name} need both an input path and a staging path"
                )
            return SourceConfig(path, staging_path, CsvDialect(**options))

        cleaning = dict(config.get("cleaning", {}))
        rules = cleaning.pop("title_rules", "standard")
        rules = (
            NAMED_TITLE_RULES[rules]
            if isinstance(rules, str)
            else [Rule(*r) for r in rules]
        )
        return cls(
            {name: parse_source_config(name) for name in RAW_FILES},
            CleaningConfig(rules, **cleaning),
        )
