"""Gradient checking: compare backpropagation against finite differences."""

from collections.abc import Callable

import numpy as np


def assert_gradient(
    loss_fn: Callable[[], float], inputs: np.ndarray, analytic_grad: np.ndarray
) -> None:
    numeric_grad = np.zeros_like(inputs)
    for index in np.ndindex(inputs.shape):
        inputs[index] += 1e-6
        loss_plus = loss_fn()
        inputs[index] -= 2e-6
        numeric_grad[index] = (loss_plus - loss_fn()) / 2e-6
        inputs[index] += 1e-6
    np.testing.assert_allclose(analytic_grad, numeric_grad, atol=1e-6)
