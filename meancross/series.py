"""Configuration shared by most operators: series partitioning and ordering, and window lengths."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Series:
    """Partition keys and sort order that divide a table into ordered series.

    Rows with the same `keys` form one series; null is a valid key value, and with no keys
    the whole table is one series. `order` must uniquely identify each row in a series, and its last column
    must not be null. If every series is known to fit in a single task, set `tasks` to the desired
    parallelism so that operators can skip measuring the input size.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    tasks: int | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if not self.order:
            raise ValueError("a series needs at least one order column")


@dataclass(frozen=True)
class Lengths:
    """Short and long window lengths, in rows, days or ticks depending on the signal."""

    short: int = 20
    long: int = 50

    def __post_init__(self) -> None:
        if not 0 < self.short < self.long:
            raise ValueError(
                f"window lengths must satisfy 0 < short < long, got {self.short}, {self.long}"
            )


def require_positive(**settings: int) -> None:
    """Raise ValueError for the first setting that is zero or negative."""
    for name, value in settings.items():
        if value <= 0:
            raise ValueError(f"{name} must be positive, got {value}")


PER_SYMBOL = ("symbol",)
BY_ARRIVAL = Series(PER_SYMBOL, ("seq",))
BY_TICK = Series(PER_SYMBOL, ("tick", "seq"))
BY_EPOCH = Series(PER_SYMBOL, ("epoch_s", "seq"))
WHOLE_FEED = Series((), ("seq",))
DEFAULT_LENGTHS = Lengths()
