"""Forecasts of short monthly series by seasonal exponential smoothing."""

from __future__ import annotations

import itertools

import numpy as np

SEASON = 12
#: Weights of new months for the level (0: the mean of all months) and the trend, how much of the first year's pattern
#: holds, and how far a trend carries on.
LEVELS, TRENDS, PATTERNS, DAMPING = (0.0, 0.1, 0.3, 0.6), (0.0, 0.1, 0.3), (0.0, 0.3, 0.6, 1.0), 0.9


def seasonal_forecast(history: np.ndarray, months: int) -> tuple[np.ndarray, np.ndarray]:
    """The next ``months`` values after ``history`` (one value per month, oldest first) and their standard errors.

    Level, damped trend and yearly pattern are smoothed with every combination of settings. Each
    combination counts by how well it would have predicted the past, one month ahead, and less for each of the
    three that it uses, so a series without a yearly pattern or trend is forecast by its level. Less than a year and three months
    of history show no yearly pattern."""
    n, first = len(history), min(SEASON, max(1, len(history) // 2))
    patterns = PATTERNS if n >= SEASON + 3 else (0.0,)
    level_rate, trend_rate, share = np.array(list(itertools.product(LEVELS, TRENDS, patterns))).T
    level, trend = np.full(len(share), history[:first].mean()), np.zeros(len(share))
    pattern = np.zeros((SEASON, len(share)))
    pattern[:first] = np.outer(history[:first] - history[:first].mean(), share)
    errors = []
    for t in range(first, n):
        season = pattern[t % SEASON]
        expected = level + DAMPING * trend + season
        errors.append(history[t] - expected)
        before = level
        level = level + DAMPING * trend + np.maximum(level_rate, 1 / (t + 1)) * errors[-1]
        trend = (1 - trend_rate) * DAMPING * trend + trend_rate * (level - before)
        pattern[t % SEASON] = season + (1 - level_rate) * share * 0.3 * errors[-1]
    if not errors:
        return np.full(months, history.mean()), np.zeros(months)
    miss = np.mean(np.square(errors), 0) + 1e-9 * (1 + history.mean() ** 2)
    used = (level_rate > 0) * 1 + (trend_rate > 0) + (share > 0)
    weight = (miss.min() / miss) ** (len(errors) / 2) / len(errors) ** (used / 2)
    weight /= weight.sum()
    carried = np.cumsum(DAMPING ** np.arange(1, months + 1))
    ahead = np.array([level + carried[i] * trend + pattern[(n + i) % SEASON] for i in range(months)])
    forecast = ahead @ weight
    wander = (level_rate ** 2 * miss) @ weight * np.arange(months)
    return np.maximum(0, forecast), np.sqrt(miss @ weight + wander + (ahead - forecast[:, None]) ** 2 @ weight)
