"""In-memory logistic regression for small inputs, such as a bounded sample or a histogram."""

import numpy as np

MAX_STEPS = 100
TOLERANCE = 1e-10


def fit_logistic(
    examples: np.ndarray, sample_weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit coefficients that favor a positive margin for each row of ``examples``.

    Minimizes the weighted mean of ``log(1 + exp(-margin))`` plus an L2 regularization term, using
    the damped Newton method. Returns all zeros if there are no examples.
    """
    sample_weights = sample_weights / (sample_weights.sum() or 1)
    coefficients = np.zeros(examples.shape[1])

    def loss(coef: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, -(examples @ coef))
            + l2_penalty / 2 * coef @ coef
        )

    for _ in range(MAX_STEPS):
        error_prob = np.exp(-np.logaddexp(0, examples @ coefficients))
        gradient = l2_penalty * coefficients - examples.T @ (
            sample_weights * error_prob
        )
        hessian = (
            examples.T * (sample_weights * error_prob * (1 - error_prob))
        ) @ examples
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(gradient)), gradient)
        if step @ gradient < TOLERANCE:
            break
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
    return coefficients
