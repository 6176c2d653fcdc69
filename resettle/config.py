"""The settings file of the command line, in TOML. ``example.toml`` shows every section."""

import os
import tomllib
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

from resettle.errors import MigrationError
from resettle.settings import Settings
from resettle.sources.database import Database
from resettle.streaming.runner import TriggerConfig
from resettle.targets.clients import XmlRpcLogin
from resettle.targets.sender import DeliveryConfig

Section = dict[str, Any]


@dataclass(frozen=True)
class Config:
    """Parsed config file sections. Passwords are referenced by environment variable name rather than stored."""

    migration: Section = field(default_factory=dict)
    database: Section = field(default_factory=dict)
    application: Section = field(default_factory=dict)
    delivery: Section = field(default_factory=dict)
    stream: Section = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | None) -> "Config":
        """Load a config file, or return the defaults if no path is given."""
        try:
            sections = (
                tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
            )
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise MigrationError(f"cannot read {path}: {error}") from error
        return _build("the settings file", cls, **sections)

    def settings(self, defaults: Settings) -> Settings:
        """Return a job's default settings with the ``[migration]`` overrides applied."""
        return _build("[migration]", replace, defaults, **self.migration)

    def legacy_database(self) -> Database:
        """Build the database config from ``[database]``. Keys other than ``url`` and ``connections`` are JDBC options."""
        options = _with_password(self.database)
        database_kwargs = {
            name: options.pop(name)
            for name in ("url", "connections")
            if name in options
        }
        return _build(
            "[database]",
            Database,
            properties={name: str(value) for name, value in options.items()},
            **database_kwargs,
        )

    def target_delivery(self) -> DeliveryConfig:
        """Build the delivery config from the ``[application]`` login and the ``[delivery]`` limits."""
        login = _build("[application]", XmlRpcLogin, **_with_password(self.application))
        return _build(
            "[delivery]",
            DeliveryConfig,
            login.connect,
            f"{login.database} at {login.url}",
            **self.delivery,
        )

    def pace(self) -> TriggerConfig:
        """Build the streaming trigger config from ``[stream]``."""
        return _build("[stream]", TriggerConfig, **self.stream)


def _build(where: str, factory: Any, /, *args: Any, **values: Any) -> Any:
    try:
        return factory(*args, **values)
    except (TypeError, ValueError) as error:
        raise MigrationError(f"{where}: {error}") from error


def _with_password(section: Section) -> Section:
    options = dict(section)
    if env_var := options.pop("password_variable", None):
        if env_var not in os.environ:
            raise MigrationError(f"the environment variable {env_var} is not set")
        options["password"] = os.environ[env_var]
    return options
