"""Gravity model: flow between two places from their sizes and distance.

``expected = exp(a + b ln out + c ln in + d ln km)``, with the parameters that maximise the
Poisson likelihood of the observed moves. Each Newton step is one aggregate over the pairs; only
its 15 sums come back, so the fit's cost on the driver does not depend on the number of pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A fit ends when the next step would change no expected flow by more than this share.
PRECISION = 1e-8


def _features() -> list[Column]:
    return [F.lit(1.0), F.log("out"), F.log("in"), F.log("km")]


def expected_moves(beta: np.ndarray) -> Column:
    return F.exp(sum((F.lit(float(b)) * x for b, x in zip(beta, _features())), F.lit(0.0)))


def fit_gravity_model(pairs: DataFrame) -> np.ndarray | None:
    """``(a, b, c, d)`` for ``(moves, out, in, km)`` rows; ``None`` when there are no moves to fit.

    The likelihood is concave. A step that lowers it is halved, so the fit always settles.
    """
    x, y = _features(), F.col("moves")
    total, rows, reach = pairs.agg(F.sum(y), F.count(F.lit(1)), F.max(sum((F.abs(f) for f in x), F.lit(0.0)))).first()
    if not total:
        return None
    upper = [(i, j) for i in range(4) for j in range(i, 4)]

    def sums(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        mu = F.col("mu")
        log_mu = sum((F.lit(float(b)) * f for b, f in zip(beta, x)), F.lit(0.0))
        got = pairs.withColumn("mu", expected_moves(beta)).agg(
            F.sum(y * log_mu - mu), *[F.sum((y - mu) * f) for f in x], *[F.sum(mu * x[i] * x[j]) for i, j in upper]).first()
        curvature = np.zeros((4, 4))
        for (i, j), value in zip(upper, got[5:]):
            curvature[i, j] = curvature[j, i] = value
        return got[0], np.array(got[1:5]), curvature

    beta = np.array([np.log(total / rows), 0.0, 0.0, 0.0])
    likelihood, slope, curvature = sums(beta)
    while True:
        step = np.linalg.lstsq(curvature, slope, rcond=None)[0]
        while np.abs(step).max() * reach > PRECISION:
            found = sums(beta + step)
            if found[0] >= likelihood - 1e-12 * abs(likelihood):
                break
            step = step / 2
        else:
            return beta
        beta = beta + step
        likelihood, slope, curvature = found
