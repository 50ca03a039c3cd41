"""Logistic regression on pre-aggregated rows, fitted with MLlib and scored as a SQL expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carelens.functions import named_exprs

INTERCEPT = "intercept"


def fit_logistic(
    grouped_counts: DataFrame,
    terms: Sequence[str],
    label_col: str,
    *,
    penalty: float,
    tolerance: float,
) -> dict[str, float]:
    """Fit and return the intercept and a coefficient per column in `terms`. Both classes must be present.

    Each input row represents `count` observations with the same terms and label. Weighting by
    `count` gives the same fit as the raw data while the optimiser iterates over fewer rows. It
    minimises the mean negative log-likelihood plus `penalty` times half the sum of the squared
    coefficients (L2). Terms are not standardised, and the intercept is not penalised.
    """
    feature_array = expr(
        f"array({', '.join(f'CAST({term} AS double)' for term in terms)})"
    )
    training_data = grouped_counts.select(
        array_to_vector(feature_array).alias("features"),
        *named_exprs(label=f"CAST({label_col} AS int)"),
        "count",
    )
    model = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=penalty,
        standardization=False,
        tol=tolerance,
        maxIter=500,
    ).fit(training_data)
    return {
        INTERCEPT: model.intercept,
        **dict(zip(terms, model.coefficients.toArray().tolist(), strict=True)),
    }


def refine_fit(
    grouped_counts: DataFrame,
    coefficients: Mapping[str, float],
    label_col: str,
    penalty: float,
) -> dict[str, float]:
    """Refine a `fit_logistic` result with one Newton step, computed in a single pass over the data.

    MLlib converges to about eight digits, and the remaining error varies with partitioning. This
    step removes that error, for coefficients that are published rather than only used for scoring.
    """
    terms = {name: name for name in coefficients if name != INTERCEPT}
    feature_exprs = [f"CAST({terms.get(name, 1)} AS double)" for name in coefficients]
    gradient_exprs = (
        f"sum(count * (fitted - CAST({label_col} AS int)) * {feature})"
        for feature in feature_exprs
    )
    hessian_exprs = (
        f"sum(count * fitted * (1 - fitted) * {a} * {b})"
        for a in feature_exprs
        for b in feature_exprs
    )
    total_count, gradient, hessian = (
        grouped_counts.selectExpr(
            "*", f"1 / (1 + exp(-({log_odds(terms, coefficients)}))) AS fitted"
        )
        .selectExpr(
            "sum(count)",
            f"array({', '.join(gradient_exprs)})",
            f"array({', '.join(hessian_exprs)})",
        )
        .first()
    )
    coefficient_vector = np.array(list(coefficients.values()))
    penalty_matrix = np.diag(
        [0.0 if name == INTERCEPT else penalty * total_count for name in coefficients]
    )
    step = np.linalg.solve(
        np.reshape(hessian, penalty_matrix.shape) + penalty_matrix,
        gradient + penalty_matrix @ coefficient_vector,
    )
    return dict(zip(coefficients, (coefficient_vector - step).tolist(), strict=True))


def log_odds(terms: Mapping[str, str], coefficients: Mapping[str, float]) -> str:
    """Return SQL for a row's log-odds, given each term's expression and coefficient."""
    term_exprs = {INTERCEPT: "1", **terms}
    return " + ".join(
        f"{value!r}D * CAST({term_exprs[term]} AS double)"
        for term, value in coefficients.items()
    )


def coefficient_rows_sql(coefficients: Mapping[str, float]) -> str:
    """Return a SQL generator expression that emits one (term, coefficient) row per term."""
    pairs = ", ".join(f"'{term}', {value!r}D" for term, value in coefficients.items())
    return f"explode(map({pairs})) AS (term, coefficient)"
