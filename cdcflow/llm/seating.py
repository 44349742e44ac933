"""Vectorised sampling of table counts in a Pitman-Yor Chinese restaurant process.

The model depends on a seating arrangement only through the number of tables serving each dish. Given a dish's weight
``x``, its ``c`` customers occupy ``t`` tables with probability proportional to ``S(c, t) * x^t``, where the generalised
Stirling number ``S`` sums over seating arrangements (Teh, 2006). One sample therefore reseats all of a dish's customers.

For small customer counts, ``S`` is tabulated. For large counts, it is computed by numerical integration at the few
points a rejection sampler evaluates. Both methods sample from the same distribution, up to floating-point rounding.
"""

from __future__ import annotations

import math

import numpy as np

from cdcflow.llm.arrays import sizes_to_offsets, run_offsets

MAX_TABULATED_COUNT = 512
_CELLS_PER_BATCH = 1 << 20
_REJECTION_BATCH_SIZE = 2048
# The integration contour leaves the saddle point in this direction, in quadrature panels that double in length.
_CONTOUR_DIRECTION = np.exp(0.625j * np.pi)
_QUADRATURE_PANEL_EDGES = np.append(0, 2.0 ** np.arange(-1, 10))
_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(16)


def log_stirling(max_count: int, discount: float) -> np.ndarray:
    """Build a lookup table of ``log S(c, t)`` for ``c`` and ``t`` up to ``max_count``."""
    log_s = np.full((max_count + 1, max_count + 1), -np.inf)
    log_s[0, 0] = 0.0
    for customers in range(max_count):
        tables = np.arange(1, customers + 1)
        log_s[customers + 1, 1:] = log_s[customers, :-1]
        existing_table_term = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers + 1, tables], existing_table_term
        )
    return log_s


def _find_saddle_point(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Bisect for the ``-log z`` at which the expected customer count matches, avoiding the branch point at 0."""
    low = -np.log(customers)
    high = np.full(len(customers), 4.0)
    for _ in range(40):
        mid = (low + high) / 2
        z = np.exp(-np.exp(mid))
        log1m_z = _log1mexp(-np.exp(mid))
        exceeds_target = tables * discount * z * np.exp(
            (discount - 1) * log1m_z
        ) > -np.expm1(discount * log1m_z) * (customers + 1)
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    return np.exp(low)


def _log1mexp(x: np.ndarray) -> np.ndarray:
    """Compute ``log(1 - exp(x))`` for real or complex ``x``, avoiding catastrophic cancellation at either extreme."""
    values = np.exp(x)
    is_small = np.abs(values) < 0.5
    small_values = np.where(is_small, values, 0)
    return np.where(
        is_small,
        2 * np.arctanh(small_values / (small_values - 2)),
        np.log(-np.expm1(x)),
    )


def log_scaled_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute ``log(S(c, t) / c!)`` in time independent of ``c``.

    The ratio is the coefficient of ``z^c`` in ``((1 - (1 - z)^d) / d)^t / t!``, evaluated with Cauchy's integral
    formula over ``-log z``.
    """
    saddle = _find_saddle_point(customers, tables, discount)[:, None]
    c = customers[:, None].astype(np.float64)
    t = tables[:, None].astype(np.float64)
    curvature = (c + 1) * (1 + (1 - discount) / np.expm1(saddle) - (c + 1) / t)
    edges = np.minimum(
        _QUADRATURE_PANEL_EDGES / np.sqrt(np.maximum(curvature, saddle**-2)),
        np.pi / _CONTOUR_DIRECTION.imag,
    )
    half_widths = np.diff(edges)[:, :, None] / 2
    contour = saddle + _CONTOUR_DIRECTION * (
        edges[:, :-1, None] + half_widths * (1 + _NODES)
    ).reshape(len(c), -1)
    log_peak, log_powers = (
        t * _log1mexp(discount * _log1mexp(-points)) for points in (saddle, contour)
    )
    log_kernel = c * (contour - saddle) - log_peak
    # A constant term contributes nothing to the integral. Subtract it to preserve precision when one table dominates.
    is_flat = (log_peak > -0.01) & (c > 100 * t)
    flat_integrand = np.expm1(np.where(is_flat, log_powers, 0)) * np.exp(
        np.where(is_flat, log_kernel, 0)
    )
    integrand = (
        np.where(is_flat, flat_integrand, np.exp(log_powers + log_kernel))
        * _CONTOUR_DIRECTION
    )
    integral = (integrand.imag * (half_widths * _NODE_WEIGHTS).reshape(len(c), -1)).sum(
        axis=1
    ) / np.pi
    log_factorials = np.array([math.lgamma(count + 1) for count in tables.tolist()])
    return (
        (log_peak + c * saddle)[:, 0]
        + np.log(integral)
        - tables * np.log(discount)
        - log_factorials
    )


def _estimate_table_count_moments(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return saddle-point estimates of the mean and standard deviation. Their accuracy only affects sampling speed."""
    low = np.full(len(customers), -80.0)
    high = np.zeros(len(customers))
    for _ in range(60):
        mid = (low + high) / 2
        exceeds_target = (
            weights * -np.expm1(mid) * np.exp(mid * (discount - 1)) > customers
        )
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    mean = weights / discount * -np.expm1(low * discount)
    variance = mean - customers / (1 + (1 - discount) * np.expm1(-low))
    clipped_mean = np.clip(np.round(mean), 1, customers - 1)
    return clipped_mean.astype(np.int64), np.ceil(
        np.sqrt(np.maximum(variance, 1))
    ).astype(np.int64)


def _rejection_sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Draw table counts by rejection sampling.

    The distribution is log-concave in ``t``, so a line through two adjacent log probabilities is an upper envelope.
    """

    def unnormalised_log_prob(
        tables: np.ndarray, dishes: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return log_scaled_stirling(
            customers[dishes], tables, discount
        ) + tables * np.log(weights[dishes])

    mean, std = _estimate_table_count_moments(customers, weights, discount)
    lower = np.stack([np.ones_like(mean), mean + 1])
    upper = np.stack([mean, customers])
    anchors = np.clip(np.stack([mean - std, mean + std]), 1, customers - 1)
    anchor_log_probs = np.stack([unnormalised_log_prob(anchor) for anchor in anchors])
    slopes = (
        np.stack([unnormalised_log_prob(anchor + 1) for anchor in anchors])
        - anchor_log_probs
    )
    modes = np.where(slopes > 0, upper, lower)
    decay = np.maximum(np.abs(slopes), 1e-300)
    truncated_mass = -np.expm1(-decay * (upper - lower + 1))
    log_masses = (
        anchor_log_probs
        + slopes * (modes - anchors)
        + np.log(truncated_mass / -np.expm1(-decay))
    )
    upper_prob = np.exp(log_masses[1] - np.logaddexp(*log_masses))

    tables = np.empty_like(mean)
    pending = np.arange(len(mean))
    while len(pending):
        u_side, u_offset, u_accept = rng.random((3, len(pending)))
        component = (u_side < upper_prob[pending]).astype(np.int64), pending
        steps = np.minimum(
            -np.log1p(-u_offset * truncated_mass[component]) / decay[component],
            (upper - lower)[component],
        ).astype(np.int64)
        tables[pending] = modes[component] + np.where(
            slopes[component] > 0, -steps, steps
        )
        log_envelope = anchor_log_probs[component] + slopes[component] * (
            tables[pending] - anchors[component]
        )
        pending = pending[
            np.log1p(-u_accept)
            > unnormalised_log_prob(tables[pending], pending) - log_envelope
        ]
    return tables


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables serving each dish, for any customer count."""
    tables = np.minimum(customers, 1)
    weights = np.maximum(weights.astype(np.float64), 1e-300)
    is_large = customers > MAX_TABULATED_COUNT
    for batch in filter(
        len,
        np.array_split(
            np.flatnonzero(is_large), is_large.sum() // _REJECTION_BATCH_SIZE + 1
        ),
    ):
        tables[batch] = _rejection_sample_table_counts(
            customers[batch], weights[batch], discount, rng
        )

    dishes = np.flatnonzero((customers > 1) & ~is_large)
    dishes = dishes[np.argsort(customers[dishes].astype(np.uint16), kind="stable")]
    log_s = log_stirling(int(customers[dishes].max(initial=0)), discount)
    group_offsets = run_offsets(customers[dishes])
    for start, stop in zip(group_offsets[:-1], group_offsets[1:], strict=True):
        count = customers[dishes[start]]
        for batch in np.array_split(
            dishes[start:stop], (stop - start) * count // _CELLS_PER_BATCH + 1
        ):
            logits = log_s[count, 1 : count + 1, None] + np.arange(count)[
                :, None
            ] * np.log(weights[batch])
            cumulative = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
            tables[batch] = 1 + (
                cumulative < rng.random(len(batch)) * cumulative[-1]
            ).sum(axis=0)
    return tables


def sample_empty_table_mass(
    weights: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's empty-table mass from an exponentially tilted stable distribution whose mean is its weight.

    The tilt is ``exp(-mass)``. Each sample is a sum of terms drawn with Kanter's formula at a low rejection rate, so
    runtime scales with the sum of the weights.
    """
    num_terms = np.ceil(weights / discount).astype(np.int64)
    offsets = sizes_to_offsets(num_terms)
    masses = np.zeros(len(weights))
    scales = (weights / discount / np.maximum(num_terms, 1)) ** (1 / discount)
    for start in range(0, offsets[-1], _CELLS_PER_BATCH):
        pending = (
            np.searchsorted(
                offsets,
                np.arange(start, min(start + _CELLS_PER_BATCH, offsets[-1])),
                "right",
            )
            - 1
        )
        while len(pending):
            angle, (exp_sample, threshold) = np.pi * (
                1 - rng.random(len(pending))
            ), rng.standard_exponential((2, len(pending)))
            proposals = np.sin(discount * angle) / np.sin(angle) ** (1 / discount)
            proposals *= scales[pending] * (
                np.sin((1 - discount) * angle) / exp_sample
            ) ** (1 / discount - 1)
            accepted = proposals < threshold
            np.add.at(masses, pending[accepted], proposals[accepted])
            pending = pending[~accepted]
    return masses
