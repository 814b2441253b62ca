"""Scorecard configuration and scoring run options."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

MIN_SCORE = 1
MAX_SCORE = 1000

# The factors scored per month, and the full set of five that make up the base score.
MONTHLY_FACTORS = ("revenue", "roas", "conversion", "cac")
FACTORS = (*MONTHLY_FACTORS, "social")

AGGREGATION_METHODS = ("mean_last_n", "latest")
MISSING_SOCIAL_POLICIES = ("renormalize", "neutral")
BLEND_POLICIES = ("split", "best", "ig_only", "tt_only")


class Benchmark(NamedTuple):
    """Min-max scaling bounds for a metric: `worst` maps to 0 and `best` to 1."""

    worst: float
    best: float


@dataclass(frozen=True)
class Scorecard:
    """The benchmarks, weights and caps used to compute a score from metrics.

    The customer acquisition cost (CAC) bounds are 25% and 10% of a benchmark order value of 50,000.
    """

    revenue: Benchmark = Benchmark(5_000_000.0, 20_000_000.0)
    roas: Benchmark = Benchmark(1.5, 2.5)
    conversion: Benchmark = Benchmark(0.005, 0.006)
    cac: Benchmark = Benchmark(12_500.0, 5_000.0)
    weights: Mapping[str, float] = field(
        default_factory=lambda: {
            "revenue": 0.35,
            "roas": 0.20,
            "conversion": 0.15,
            "cac": 0.15,
            "social": 0.15,
        }
    )
    neutral_social: float = 0.5
    grade_worth: Mapping[int, float] = field(
        default_factory=lambda: {1: 1.0, 2: 0.85, 3: 0.55, 4: 0.25}
    )
    bad_month_penalty: float = 0.08
    least_penalty_factor: float = 0.5
    critical_cap: float = 0.35
    high_risk_cap: float = 0.55


@dataclass(frozen=True)
class ScoringOptions:
    """The parameters of a scoring run.

    Attributes:
        as_of: The scoring date.
        months_back: Lookback window for sales and daily web traffic, in months before the month of `as_of`.
        aggregate_last_n: Number of latest panel rows to average per client.
        aggregation_method: `mean_last_n`, or `latest` to use only the latest panel row.
        ga_fallback_aov: Fallback average order value for web purchases that report no revenue.
        seguidores: Manual override for the follower count.
        engagement_rate_redes: Manual override for the engagement rate. The stored social profile is replaced only
            when both this and `seguidores` are set.
        rrss_policy: How to handle missing social data: omit it (`renormalize`) or impute a neutral value (`neutral`).
        rrss_blend_policy: How to blend the two social networks: `split`, `best`, `ig_only` or `tt_only`.
        catalog_weight: Weight of the catalog overlay, when available.
        bureau_weight: Weight of the debt bureau overlay, when available.
        scorecard: Benchmarks, weights and caps.
    """

    as_of: date
    months_back: int = 24
    aggregate_last_n: int = 12
    aggregation_method: str = "mean_last_n"
    ga_fallback_aov: float = 0.0
    seguidores: int | None = None
    engagement_rate_redes: float | None = None
    rrss_policy: str = "renormalize"
    rrss_blend_policy: str = "split"
    catalog_weight: float = 0.08
    bureau_weight: float = 0.07
    scorecard: Scorecard = field(default_factory=Scorecard)

    def __post_init__(self) -> None:
        if self.aggregate_last_n < 1:
            raise ValueError(
                f"aggregate_last_n must be at least 1, not {self.aggregate_last_n}"
            )
        for name, choices in (
            ("aggregation_method", AGGREGATION_METHODS),
            ("rrss_policy", MISSING_SOCIAL_POLICIES),
            ("rrss_blend_policy", BLEND_POLICIES),
        ):
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {', '.join(choices)}, not {getattr(self, name)!r}"
                )

    @property
    def lookback_start(self) -> date:
        """The first day of the lookback window for sales and daily web traffic."""
        year, month = divmod(
            self.as_of.year * 12 + self.as_of.month - 1 - self.months_back, 12
        )
        return date(year, month + 1, 1)

    @property
    def rows_averaged(self) -> int:
        """The number of latest panel rows averaged into a client's score."""
        return 1 if self.aggregation_method == "latest" else self.aggregate_last_n
