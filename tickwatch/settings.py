"""Detector settings, validated on construction so that errors surface before any job starts."""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from tickwatch.schemas import QUOTE_METRICS

DEFAULT_METRIC = "percent_change_1h"
DEFAULT_TRIGGER = timedelta(minutes=1)
CANDIDATE_THRESHOLDS = (2.0, 2.5, 3.0, 3.5)
POLL_INTERVAL = timedelta(minutes=5)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class AnomalyRule:
    """Z-score rule for flagging anomalies.

    A value's history is the preceding values in its series that are at most `window` older. The
    value is scored if its history has more than `min_points` values, and raises an alert if it is
    more than `threshold` population standard deviations from their mean.
    """

    metric: str = DEFAULT_METRIC
    window: timedelta = timedelta(hours=1)
    min_points: int = 10
    threshold: float = 2.0

    def __post_init__(self) -> None:
        _require(bool(self.metric), "metric must name a column")
        _require(self.window > timedelta(0), "window must be positive")
        _require(self.min_points >= 0, "min_points must not be negative")
        _require(
            0 <= self.threshold < math.inf, "threshold must be finite and not negative"
        )


@dataclass(frozen=True)
class LatenessPolicy:
    """Tolerances for late and out-of-order messages.

    `lateness` is the maximum accepted delay from a quote's event time to its arrival at the broker.
    The other two fields only control how long streams wait: `reorder` is how far broker timestamps
    may be out of order within a partition, and `silence` is how long a partition may be idle while
    others advance.
    """

    lateness: timedelta = timedelta(hours=3)
    reorder: timedelta = timedelta(minutes=5)
    silence: timedelta = timedelta(hours=12)

    def __post_init__(self) -> None:
        _require(self.lateness >= timedelta(0), "lateness must not be negative")
        _require(self.reorder >= timedelta(0), "reorder must not be negative")
        _require(self.silence >= timedelta(0), "silence must not be negative")


DEFAULT_RULE = AnomalyRule()
DEFAULT_LATENESS_POLICY = LatenessPolicy()


@dataclass(frozen=True)
class DetectorSettings:
    """Configuration for the streaming detector, excluding its input topic.

    `timeout` is how long a tick is retained in state, so a coin that is idle for longer is evicted.
    `release_period` is the event-time interval whose ticks are scored together; a shorter period
    gives earlier alerts and smaller files. If `prompt` is set, ticks are scored on arrival instead.
    A `trigger` of None processes all available data and then stops.

    After a restart with a different rule, buffered ticks are scored with the new rule. If
    `rule_since` is set, those before that event time are scored with the previous rule instead.
    """

    output_path: str
    checkpoint_path: str
    rule: AnomalyRule = DEFAULT_RULE
    admission: LatenessPolicy = DEFAULT_LATENESS_POLICY
    timeout: timedelta = timedelta(hours=1)
    release_period: timedelta = timedelta(hours=1)
    trigger: timedelta | None = DEFAULT_TRIGGER
    prompt: bool = False
    rule_since: datetime | None = None

    def __post_init__(self) -> None:
        _require(bool(self.output_path), "output_path is required")
        _require(bool(self.checkpoint_path), "checkpoint_path is required")
        _require(
            self.output_path.rstrip("/") != self.checkpoint_path.rstrip("/"),
            "output_path and checkpoint_path must differ",
        )
        _require(
            self.rule.metric in QUOTE_METRICS, f"metric must be one of {QUOTE_METRICS}"
        )
        _require(
            self.timeout >= self.rule.window,
            "timeout must not be shorter than the window",
        )
        _require(self.release_period > timedelta(0), "release_period must be positive")
        _require(
            self.trigger is None or self.trigger > timedelta(0),
            "trigger must be positive",
        )
        _require(
            not (self.prompt and self.rule_since),
            "a prompt detector has no waiting ticks",
        )
