"""A classifier that multiplies the probabilities of two jointly fitted logistic regressions.

Each submodel has its own binary features. Unlike in a single linear model, strong negative evidence
in one submodel cannot be outweighed by positive evidence in the other.
"""

import numpy as np

from shelfspark.llm.arrays import counts_to_offsets

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 2e-5


def joint_log_odds(logits_a: np.ndarray, logits_b: np.ndarray) -> np.ndarray:
    """Return the log-odds that two independent events both occur, given the log-odds of each."""
    return -np.logaddexp(np.logaddexp(-logits_a, -logits_b), -logits_a - logits_b)


def fit_log_odds(
    features: np.ndarray,
    sizes: np.ndarray,
    priors: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit each feature's log-odds weight in its submodel using L-BFGS with L2 regularization.

    Args:
        features: zero-based indices of the active features, ordered by example, then by submodel.
        sizes: number of active features per example and submodel. Each must be at least one.
        priors: prior log-odds per example and submodel.
    """
    starts = counts_to_offsets(sizes)[:-1]
    signs = 2.0 * labels - 1
    # Diagonal preconditioning gives rare and frequent features roughly equal curvature.
    scales = 1 / np.sqrt(l2_penalty + np.bincount(features) / 100)

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scales
        logits = priors + np.add.reduceat(weights[features], starts).reshape(-1, 2)
        joint_logits = joint_log_odds(*logits.T)
        jacobian = -np.expm1(joint_logits[:, None] - logits[:, ::-1])
        logit_grads = (np.tanh(joint_logits / 2) - signs)[:, None] / 2 * jacobian
        grad = (
            np.bincount(features, np.repeat(logit_grads, sizes)) + l2_penalty * weights
        )
        return (
            np.logaddexp(0, -signs * joint_logits).sum()
            + l2_penalty * weights @ weights / 2,
            grad * scales,
        )

    params, history = np.zeros(len(scales)), []
    loss, grad = compute_loss_and_grad(params)
    while True:
        step = -_apply_inverse_hessian(grad, history)
        while (trial := compute_loss_and_grad(params + step))[0] > loss:
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            return (params + step) * scales
        if step @ (grad_diff := trial[1] - grad) > 0:
            history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, grad_diff)]
        params, (loss, grad) = params + step, trial


def _apply_inverse_hessian(
    grad: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over past (step, gradient difference) pairs."""
    if not history:
        return grad / (1 + np.linalg.norm(grad))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ grad / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    grad = grad * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        grad = grad + (alpha - grad_diff @ grad / (step @ grad_diff)) * step
    return grad
