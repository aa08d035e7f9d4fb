"""Tree learning parameters and the two decision rules that use them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds on the fraction of a node's lines that have a value. All comparisons are strict.

    Attributes:
        theta1: A value is frequent above this fraction, so a node has under 1/theta1 children.
        theta2: A single frequent value becomes a fixed token above this fraction.
        theta3: Multiple frequent values become branches if their combined fraction exceeds this.
        theta4: An end of line is optional above this fraction.
        theta5: An end of line that is not optional is final above this fraction.
        max_levels: Maximum depth below the root. Later tokens do not affect the tree.
    """

    theta1: float = 0.1
    theta2: float = 0.9
    theta3: float = 0.9
    theta4: float = 0.1
    theta5: float = 0.9
    max_levels: int = 11

    def __post_init__(self) -> None:
        for name in ("theta1", "theta2", "theta3", "theta4", "theta5"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must lie between 0 and 1, not {getattr(self, name)}"
                )
        if self.max_levels < 0:
            raise ValueError(f"max_levels must not be negative, not {self.max_levels}")

    def column(self, name: str) -> Column:
        """Return the named parameter as a literal column."""
        return lit(getattr(self, name))

    def n_trees(self) -> Column:
        """Return the number of trees each row belongs to, which is always one."""
        return lit(1)

    def fan_out(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since each row belongs to exactly one tree."""
        return df


@dataclass(frozen=True)
class SettingsGrid:
    """A parameter grid evaluated in one job; the ``key`` column selects each tree's settings.

    A line with a null ``key`` belongs to the trees of every parameter set. It is replicated as
    late as possible, after being shuffled and tokenized.
    """

    choices: Mapping[int, TreeSettings]
    key: str = "setting_id"

    @property
    def max_levels(self) -> int:
        """The maximum tree depth across all parameter sets."""
        return max(
            (settings.max_levels for settings in self.choices.values()), default=0
        )

    def column(self, name: str) -> Column:
        """Return a column with each row's value of the named parameter."""
        value = TreeSettings().column(name)
        for setting_id, settings in self.choices.items():
            value = when(col(self.key) == setting_id, settings.column(name)).otherwise(
                value
            )
        return value

    def n_trees(self) -> Column:
        """Return the number of trees each row belongs to."""
        return when(col(self.key).isNull(), len(self.choices)).otherwise(1)

    def fan_out(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per tree it belongs to."""
        all_ids = lit(list(self.choices)).cast("array<bigint>")
        ids = when(col(self.key).isNull(), all_ids).otherwise(array(self.key))
        return df.withColumn(self.key, explode(ids))


Settings = TreeSettings | SettingsGrid


def is_frequent(n_votes, line_count, theta1):
    """Return whether a value is frequent at a node. Accepts Spark columns or NumPy arrays."""
    return n_votes / line_count > theta1


def should_keep_values(n_frequent, frequent_mass, theta2, theta3):
    """Return whether a node's frequent values become its children rather than a single variable.

    Accepts Spark columns or NumPy arrays. ``frequent_mass`` must come from a single division of
    integer counts, so that results exactly at a threshold do not depend on summation order.
    """
    is_fixed = (n_frequent == 1) & (frequent_mass > theta2)
    is_branching = (n_frequent > 1) & (frequent_mass > theta3)
    return is_fixed | is_branching
