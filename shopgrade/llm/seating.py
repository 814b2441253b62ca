"""Sample table counts for the Chinese restaurant representation of a Pitman-Yor process.

Predictions depend on a seating arrangement only through the table count of each dish, so the sampler draws that count
and marginalises out individual assignments (Buntine and Hutter, "A Bayesian View of the Poisson-Dirichlet Process",
2010). One auxiliary gamma variable per restaurant makes its dishes conditionally independent, so they can be sampled on
different executors: `c` customers then occupy `t` tables with probability proportional to `S(c, t) * rate ** t`. `S` is
the generalised Stirling number, and `rate` is the restaurant's `opening_rates` times the dish's parent probability.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

_MAX_TABULATED_CUSTOMERS = 256
_CONTOUR_POINTS = 32


@cache
def _log_stirling_table(discount: float) -> np.ndarray:
    """Tabulate `log S(c, t)` by recurrence: the last customer either opens a new table or joins one of `t`."""
    log_stirling = np.full((_MAX_TABULATED_CUSTOMERS + 1,) * 2, -np.inf)
    log_stirling[1, 1] = 0
    for c in range(1, _MAX_TABULATED_CUSTOMERS):
        t = np.arange(1, c + 1)
        log_stirling[c + 1, t] = log_stirling[c, t] + np.log(c - discount * t)
        log_stirling[c + 1, t + 1] = np.logaddexp(
            log_stirling[c + 1, t + 1], log_stirling[c, t]
        )
    return log_stirling


@dataclass(frozen=True)
class PitmanYorPrior:
    """Hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float = 0.75
    strength: float = 1.0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "discount must lie between 0 and 1, and strength must be positive"
            )

    def unseated_mass(self, table_counts: np.ndarray | int) -> np.ndarray:
        """Return the unnormalised probability of opening a new table, given each restaurant's table count."""
        return self.strength + self.discount * table_counts

    def opening_rates(
        self, table_counts: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the auxiliary variable that decouples each restaurant's dishes. Its mean is `unseated_mass`."""
        return rng.gamma(
            self.unseated_mass(table_counts) / self.discount, self.discount
        )

    def draw_tables(
        self, customer_counts: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count of each dish, resampling all of its customers as one block."""
        table_counts = np.ones(len(customer_counts), np.int64)
        tabulated = np.flatnonzero(
            (customer_counts > 1) & (customer_counts <= _MAX_TABULATED_CUSTOMERS)
        )
        tabulated = tabulated[
            np.argsort(customer_counts[tabulated].astype(np.uint16), kind="stable")
        ]
        unique_counts, group_starts = np.unique(
            customer_counts[tabulated], return_index=True
        )
        for count, dishes in zip(
            unique_counts, np.split(tabulated, group_starts[1:]), strict=False
        ):
            logits = _log_stirling_table(self.discount)[count, 1 : count + 1, None]
            logits = logits + np.outer(np.arange(count), np.log(rates[dishes]))
            cumulative = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
            table_counts[dishes] += (
                cumulative < rng.random(len(dishes)) * cumulative[-1]
            ).sum(axis=0)
        is_large = customer_counts > _MAX_TABULATED_CUSTOMERS
        table_counts[is_large] += self._draw_further_tables(
            customer_counts[is_large] - 1, rates[is_large], rng
        )
        return table_counts

    def _draw_further_tables(
        self, remaining: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the number of tables beyond the first, for dishes with too many customers for the lookup table.

        The count is Poisson, conditioned on the table sizes summing to the customer count. It is approximated by a
        binomial distribution with the same mean and variance. Both moments are coefficients of the generating function
        of `S`, computed by contour integration along a parabola that passes near its saddle point.
        """
        discount = self.discount
        logit = np.zeros(len(remaining))
        for step in 32 * 0.5 ** np.arange(40):
            odds = np.exp(logit)
            at_other_tables = rates * odds * (1 + odds) ** -discount
            at_first_table = (3 - discount) * odds
            logit += np.where(at_other_tables + at_first_table > remaining, -step, step)
        vertex = np.log1p(1 / odds)
        width = (
            at_other_tables * (1 + (1 - discount) * odds) + at_first_table * (1 + odds)
        ) ** -0.5
        contour = 1 + 1j * np.outer(
            np.arange(_CONTOUR_POINTS) + 0.5, width / (4 * vertex)
        )
        one_minus_z = -np.expm1(-vertex * contour**2)
        poisson_rate = rates * (1 - one_minus_z**discount) / discount
        exponent = poisson_rate + remaining * vertex * contour**2
        weights = (
            np.exp(exponent - exponent[0].real)
            * one_minus_z ** (discount - 1)
            * contour
        )
        weights /= weights.real.sum(axis=0)
        mean = (weights * poisson_rate).real.sum(axis=0)
        underdispersion = (
            -(weights * (poisson_rate - mean) ** 2).real.sum(axis=0) / mean
        )
        trials = np.ceil(mean / np.clip(underdispersion, 1e-3, 1)).astype(np.int64)
        return np.minimum(rng.binomial(trials, mean / trials), remaining)
