"""Load dataset contracts and their version pins from a TOML file."""

import tomllib
from dataclasses import dataclass
from importlib.resources import files
from pathlib import Path

from feedlake.quality.contract_rules import RULE_KINDS, RowRule, ValueRule


class ContractConfigError(ValueError):
    """Raised when the dataset contract configuration is invalid."""


@dataclass(frozen=True)
class Contract:
    """A versioned set of rules for one table, whose primary key is `key`."""

    name: str
    version: str
    table: str
    key: str
    row_rules: list[RowRule]
    value_rules: list[ValueRule]

    @property
    def rule_names(self) -> list[str]:
        """The `kind` of each rule, with row rules before value rules."""
        return [rule.kind for rule in (*self.row_rules, *self.value_rules)]


@dataclass(frozen=True)
class ContractConfig:
    """The pinned contracts, in pin order, and their table schemas."""

    contracts: list[Contract]
    schemas: dict[str, str]


def split_pin(pin: object) -> tuple[str, str]:
    """Split a pin at its last '@' and return the trimmed name and version."""
    name, _, version = pin.rpartition("@") if isinstance(pin, str) else ("", "", "")
    parts = name.strip(), version.strip()
    if not all(parts):
        raise ContractConfigError(f"{pin!r} is not a pin of the form name@version")
    return parts


def _load_pinned_contract(pin_key: str, pin: object, definitions: dict) -> Contract:
    name, version = split_pin(pin)
    if name != pin_key:
        raise ContractConfigError(
            f"the pin under {pin_key!r} names another contract, {name!r}"
        )
    try:
        definition = definitions[f"{name}@{version}"]
        rules = [RULE_KINDS[rule.pop("kind")](**rule) for rule in definition["rules"]]
        return Contract(
            name,
            version,
            definition["table"],
            definition["key"],
            [rule for rule in rules if isinstance(rule, RowRule)],
            [rule for rule in rules if isinstance(rule, ValueRule)],
        )
    except (KeyError, TypeError) as exc:
        raise ContractConfigError(
            f"{name}@{version} is not fully defined: {exc}"
        ) from exc


def load_contracts(path: str | Path | None = None) -> ContractConfig:
    """Read a configuration like `dataset_contracts.toml`, which is the default."""
    config_file = Path(path) if path else files(__package__) / "dataset_contracts.toml"
    settings = tomllib.loads(config_file.read_text(encoding="utf-8"))
    for section in ("pins", "tables", "contracts"):
        if not isinstance(settings.get(section), dict) or not settings[section]:
            raise ContractConfigError(
                f"{config_file} needs a [{section}] table with entries"
            )
    pins = settings["pins"].items()
    contracts = [
        _load_pinned_contract(key, pin, settings["contracts"]) for key, pin in pins
    ]
    return ContractConfig(contracts, settings["tables"])
