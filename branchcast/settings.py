"""Validated settings for a forecast run and its random forest."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from branchcast.errors import SettingsError


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _require_int(name: str, value: object, minimum: int) -> None:
    _require(
        type(value) is int and value >= minimum,
        f"{name} must be a whole number of at least {minimum}, not {value!r}",
    )


@dataclass(frozen=True)
class RunSettings:
    """Date settings for one run. The system clock is never read, so runs are reproducible.

    Attributes:
        run_date: First day to forecast; the training window ends on the previous day.
        since: Orders ready before this day are ignored.
        horizon_days: Length of the forecast horizon in days.
        hourly_days: Initial days published at hourly granularity, without a growth factor. Must
            be at least a week, because the run date's own week has no growth factor.
        blend_days: Initial forecast days treated as actuals when fitting trends.
    """

    run_date: date
    since: date
    horizon_days: int = 32
    hourly_days: int = 11
    blend_days: int = 7

    def __post_init__(self) -> None:
        _require(
            type(self.run_date) is date,
            f"run_date must be a date, not {self.run_date!r}",
        )
        _require(type(self.since) is date, f"since must be a date, not {self.since!r}")
        _require(self.since < self.run_date, "since must lie before run_date")
        _require_int("hourly_days", self.hourly_days, 7)
        _require_int("blend_days", self.blend_days, 0)
        _require_int(
            "horizon_days", self.horizon_days, max(self.hourly_days, self.blend_days)
        )

    def day(self, offset: int) -> date:
        """Return the date ``offset`` days after the run date."""
        return self.run_date + timedelta(days=offset)

    @property
    def last_day(self) -> date:
        """The last day of the forecast horizon."""
        return self.day(self.horizon_days - 1)

    def on(self, run_date: date) -> RunSettings:
        """Return a copy of these settings with the given run date."""
        return replace(self, run_date=run_date)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. All features are considered at every split.

    Attributes:
        trees: Number of trees whose predictions are averaged.
        max_depth: Maximum tree depth; ``None`` grows trees until leaves are pure.
        min_leaf_rows: Minimum number of sampled rows per leaf.
        sample_fraction: Expected size of a tree's bootstrap sample, as a fraction of all rows.
        seed: Random seed for bootstrap sampling.
    """

    trees: int = 600
    max_depth: int | None = None
    min_leaf_rows: int = 1
    sample_fraction: float = 0.8
    seed: int = 5

    def __post_init__(self) -> None:
        _require_int("trees", self.trees, 1)
        _require_int("min_leaf_rows", self.min_leaf_rows, 1)
        _require_int("seed", self.seed, 0)
        if self.max_depth is not None:
            _require_int("max_depth", self.max_depth, 1)
        _require(
            0 < self.sample_fraction <= 1,
            "sample_fraction must be above 0 and at most 1",
        )

    @property
    def is_reduced(self) -> bool:
        """Whether the forest has fewer or shallower trees than the default one."""
        return self.trees < ForestSettings.trees or self.max_depth is not None

    def describe(self) -> str:
        """Return a one-line summary of the settings for logging."""
        depth = (
            "unlimited depth" if self.max_depth is None else f"depth {self.max_depth}"
        )
        summary = (
            f"{self.trees} trees of {depth}, leaves of {self.min_leaf_rows} or more rows, "
            f"{self.sample_fraction:.0%} bootstrap samples, seed {self.seed}"
        )
        if self.is_reduced:
            summary += f" (reduced from the default {ForestSettings.trees} trees of unlimited depth)"
        return summary
