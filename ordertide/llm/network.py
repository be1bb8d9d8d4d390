"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from ordertide.llm.labelled import fit_logistic, sigmoid

_STEPS = 1500
_BATCH = 128
_LEARNING_RATE = 0.004
_WEIGHT_DECAY = 0.001
_CALIBRATE_ON_ONE_IN = 5


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one hidden ReLU layer and one output."""

    centre: np.ndarray
    spread: np.ndarray
    parameters: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.parameters, (features - self.centre) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden: int, seed: int
) -> Network:
    """Train on 80% of the rows and fit the temperature on the held-out 20%.

    If there are no rows, the returned network always predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    parameters = [
        rng.normal(0, num_features**-0.5, (num_features, hidden)),
        *np.zeros((2, hidden)),
    ]
    parameters.append(np.zeros(1))
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), parameters)

    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-3, parameters)
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATE_ON_ONE_IN == 0
    train_inputs = (features[~is_holdout] - network.centre) / network.spread
    _train_with_adam(parameters, train_inputs, labels[~is_holdout], rng)
    holdout_logits = network.logits(features[is_holdout])[:, None]
    (inverse_temperature,) = fit_logistic(
        holdout_logits, labels[is_holdout], prior=np.ones(1)
    )
    return replace(
        network, temperature=1 / float(np.clip(inverse_temperature, 0.05, 2.0))
    )


def _forward(
    parameters: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    activations = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return activations, activations @ output_weights + output_bias


def _train_with_adam(
    parameters: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy in place, using mini-batch Adam with linear learning rate decay."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH)
        activations, logits = _forward(parameters, inputs[batch])
        logit_grad = (sigmoid(logits) - labels[batch]) / _BATCH
        hidden_grad = np.outer(logit_grad, parameters[2]) * (activations > 0)
        grads = (
            inputs[batch].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            activations.T @ logit_grad,
            logit_grad.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            parameters, grads, first_moments, second_moments, strict=True
        ):
            grad = grad + _WEIGHT_DECAY * param
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
