"""Beta-binomial empirical Bayes for click-through rates.

Each product of an advertiser has c clicks in t trials. Across the
advertiser's products, the true rates are modelled as Beta(alpha, beta); the
maximum-likelihood (alpha, beta) of the beta-binomial model then gives every
product the shrunk estimate (c + alpha) / (t + alpha + beta).

The likelihood depends on the data only through how many products share each
(c, t) pair, so Spark first reduces products to that histogram (a normal
partial/final aggregation) and only the histogram of one advertiser is
handed to the optimiser. Its size is bounded by the distinct (c, t) pairs,
not by traffic or catalogue size.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parameters are kept inside this range: at the upper end the prior is so
# tight that every product gets the advertiser's pooled rate.
LOG_MIN, LOG_MAX = math.log(1e-8), math.log(1e8)


def digamma(x: np.ndarray) -> np.ndarray:
    """psi(x) for x > 0: recurrence up to x >= 6, then the asymptotic series."""
    x = np.asarray(x, dtype=float).copy()
    acc = np.zeros_like(x)
    while True:
        small = x < 6
        if not small.any():
            break
        acc[small] -= 1.0 / x[small]
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 * (1 / 132)))))
    return acc + np.log(x) - 0.5 * inv - series


def trigamma(x: np.ndarray) -> np.ndarray:
    """psi'(x) for x > 0: recurrence up to x >= 6, then the asymptotic series."""
    x = np.asarray(x, dtype=float).copy()
    acc = np.zeros_like(x)
    while True:
        small = x < 6
        if not small.any():
            break
        acc[small] += 1.0 / (x[small] * x[small])
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv * (1 + inv * (0.5 + inv * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 * (1 / 30))))))
    return acc + series


_HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


def lgamma(x: np.ndarray) -> np.ndarray:
    """log Gamma(x) for x > 0: recurrence up to x >= 8, then Stirling's series."""
    x = np.asarray(x, dtype=float).copy()
    acc = np.zeros_like(x)
    while True:
        small = x < 8
        if not small.any():
            break
        acc[small] -= np.log(x[small])
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 * (1 / 1680))))
    return acc + (x - 0.5) * np.log(x) - x + _HALF_LOG_2PI + series


def log_likelihood(a: float, b: float, c: np.ndarray, t: np.ndarray, w: np.ndarray) -> float:
    """Beta-binomial log-likelihood (without the binomial coefficients)."""
    f = c.astype(float)
    n = t.astype(float)
    terms = lgamma(f + a) + lgamma(n - f + b) - lgamma(n + a + b)
    terms = terms - (math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b))
    return float(np.dot(w, terms))


def fit_beta_binomial(c: np.ndarray, t: np.ndarray, w: np.ndarray, max_iter: int = 100) -> tuple[float, float]:
    """Maximum-likelihood (alpha, beta) for products with c clicks in t trials, w products each.

    Newton's method on (log alpha, log beta) with a backtracking line search
    (the log scale keeps both positive); gradient ascent where the Hessian is
    not negative definite. Starts from the method-of-moments estimate. A parameter
    whose likelihood still rises at the end of its range stays there, and the other
    one is fitted alone.
    """
    c = np.asarray(c, dtype=float)
    t = np.asarray(t, dtype=float)
    w = np.asarray(w, dtype=float)
    if not c.any():
        # No clicks at all: the likelihood grows as alpha -> 0 for any beta.
        return math.exp(LOG_MIN), 1.0
    if (c == t).all():
        # Only clicks: the mirror image, beta -> 0.
        return 1.0, math.exp(LOG_MIN)
    pooled = float(np.dot(w, c) / np.dot(w, t))
    # Slope of the likelihood where the prior is a single rate. If it doesn't rise from there,
    # the rates vary no more than chance allows, and every product gets the pooled rate.
    spread = c * (c - 1) / pooled + (t - c) * (t - c - 1) / (1 - pooled) - t * (t - 1)
    if np.dot(w, spread) <= 1e-9 * np.dot(w, t * t):
        return pooled * math.exp(LOG_MAX), (1 - pooled) * math.exp(LOG_MAX)
    p = c / t
    mean = float(np.dot(w, p) / w.sum())
    mean = min(max(mean, 1e-6), 1 - 1e-6)
    var = float(np.dot(w, (p - mean) ** 2) / w.sum())
    s0 = mean * (1 - mean) / var - 1 if var > 0 else 100.0
    s0 = min(max(s0, 1e-2), 1e6)
    x = np.array([math.log(mean * s0), math.log((1 - mean) * s0)])
    x = np.clip(x, LOG_MIN, LOG_MAX)

    def value(z):
        return log_likelihood(math.exp(z[0]), math.exp(z[1]), c, t, w)

    f0 = value(x)
    for _ in range(max_iter):
        a, b = math.exp(x[0]), math.exp(x[1])
        d_ab = digamma(np.array([a + b]))[0]
        d_ntab = digamma(t + a + b)
        ga = float(np.dot(w, digamma(c + a) - d_ntab)) + w.sum() * (d_ab - digamma(np.array([a]))[0])
        gb = float(np.dot(w, digamma(t - c + b) - d_ntab)) + w.sum() * (d_ab - digamma(np.array([b]))[0])
        t_ab = trigamma(np.array([a + b]))[0]
        t_ntab = trigamma(t + a + b)
        haa = float(np.dot(w, trigamma(c + a) - t_ntab)) + w.sum() * (t_ab - trigamma(np.array([a]))[0])
        hbb = float(np.dot(w, trigamma(t - c + b) - t_ntab)) + w.sum() * (t_ab - trigamma(np.array([b]))[0])
        hab = float(-np.dot(w, t_ntab)) + w.sum() * t_ab
        # Chain rule to the log scale.
        g = np.array([ga * a, gb * b])
        h = np.array([[haa * a * a + ga * a, hab * a * b], [hab * a * b, hbb * b * b + gb * b]])
        free = ~(((x <= LOG_MIN) & (g < 0)) | ((x >= LOG_MAX) & (g > 0)))
        g = np.where(free, g, 0.0)
        if np.max(np.abs(g)) < 1e-13 * max(1.0, abs(f0)):
            break
        if not free.all():
            h = np.where(np.outer(free, free), h, -np.eye(2))
        step = None
        if h[0, 0] < 0 and np.linalg.det(h) > 0:
            step = -np.linalg.solve(h, g)
        if step is None or np.dot(step, g) <= 0:
            step = g / max(1.0, np.max(np.abs(g)))
        scale = 1.0
        improved = False
        for _ in range(40):
            cand = np.clip(x + scale * step, LOG_MIN, LOG_MAX)
            f1 = value(cand)
            if f1 >= f0 - 1e-12 * abs(f0):
                improved = True
                break
            scale *= 0.5
        if not improved:
            break
        moved = np.max(np.abs(cand - x))
        x, f0 = cand, f1
        # A flat likelihood stops rising long before the parameters settle.
        if moved < 1e-9:
            break
    return math.exp(x[0]), math.exp(x[1])


# Python workers receive the fitting code by value, so it runs even where this
# package is installed only on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRIOR_SCHEMA = "advertiser_id string, alpha double, beta double"


def _fit_group(group: pa.Table) -> pa.Table:
    # Arrow rather than pandas: pandas may hand a column of text back in several chunks, which Spark refuses.
    group = group.sort_by([("clicks", "ascending"), ("trials", "ascending")])  # sums don't depend on the rows' order then
    clicks, trials, products = (group[name].to_numpy() for name in ("clicks", "trials", "products"))
    fitted = [fit_beta_binomial(clicks, trials, products)] if products.sum() >= 2 else []
    return pa.table(
        {
            "advertiser_id": group["advertiser_id"].slice(0, len(fitted)),
            "alpha": pa.array([alpha for alpha, _ in fitted], pa.float64()),
            "beta": pa.array([beta for _, beta in fitted], pa.float64()),
        }
    )


def fit_priors(per_product: DataFrame) -> DataFrame:
    """Fitted (alpha, beta) per advertiser with at least two products.

    ``per_product`` holds ``advertiser_id, clicks, trials`` with trials > 0.
    """
    histogram = per_product.groupBy("advertiser_id", "clicks", "trials").agg(F.count(F.lit(1)).alias("products"))
    # The histograms are small but slow to fit. A given number of partitions is kept, where
    # adaptive execution would merge them by size into a few tasks.
    tasks = int(per_product.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return histogram.repartition(tasks, "advertiser_id").groupBy("advertiser_id").applyInArrow(_fit_group, PRIOR_SCHEMA)
