"""Scoring parameters as column expressions, so the same query plan supports fixed options and per-request overrides."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from shopgrade.config import Scorecard, ScoringOptions
from shopgrade.functions.dates import month_index

# Request columns that can override the run's options.
REQUEST_ARGUMENTS = (
    "months_back",
    "aggregate_last_n",
    "ga_fallback_aov",
    "seguidores",
    "engagement_rate_redes",
    "rrss_policy",
    "rrss_blend_policy",
    "with_catalog",
    "with_bureau",
    "catalog_weight",
    "bureau_weight",
)


@dataclass(frozen=True)
class ScoringParams:
    """Per-row scoring parameters: the fields of `ScoringOptions`, plus two flags that only a request can set.

    Attributes:
        with_catalog: Whether the catalogue overlay applies.
        with_bureau: Whether the debt bureau overlay and its caps apply.
    """

    as_of: Column
    months_back: Column
    aggregate_last_n: Column
    ga_fallback_aov: Column
    seguidores: Column
    engagement_rate_redes: Column
    rrss_policy: Column
    rrss_blend_policy: Column
    with_catalog: Column
    with_bureau: Column
    catalog_weight: Column
    bureau_weight: Column
    scorecard: Scorecard

    @classmethod
    def fixed(cls, options: ScoringOptions) -> Self:
        """Build constant parameters for all rows, enabling whichever overlays are supplied."""
        return cls(
            as_of=lit(options.as_of),
            months_back=lit(options.months_back),
            aggregate_last_n=lit(options.rows_averaged),
            ga_fallback_aov=lit(float(options.ga_fallback_aov)),
            seguidores=lit(options.seguidores),
            engagement_rate_redes=lit(options.engagement_rate_redes),
            rrss_policy=lit(options.rrss_policy),
            rrss_blend_policy=lit(options.rrss_blend_policy),
            with_catalog=lit(True),
            with_bureau=lit(True),
            catalog_weight=lit(options.catalog_weight),
            bureau_weight=lit(options.bureau_weight),
            scorecard=options.scorecard,
        )

    @classmethod
    def requested(cls, options: ScoringOptions, columns: list[str]) -> Self:
        """Build per-row parameters from the request `columns`. Nulls fall back to `options`; overlays are opt-in."""
        defaults = replace(
            cls.fixed(options), with_catalog=lit(False), with_bureau=lit(False)
        )
        override_cols = [name for name in REQUEST_ARGUMENTS if name in columns]
        return replace(
            defaults,
            **{name: coalesce(name, getattr(defaults, name)) for name in override_cols}
        )

    def in_lookback(self, month: Column | str) -> Column:
        """Return whether `month` is at most `months_back` months before the `as_of` month. There is no upper bound."""
        return month_index(self.as_of) - month_index(month) <= self.months_back
