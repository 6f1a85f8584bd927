"""A small NumPy convolutional neural network (CNN) over fixed-length byte windows.

The layers are a byte embedding, convolutions of several widths, global max pooling, ReLU, and a
softmax output that produces class probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from featurelab.llm.learning import Adam, softmax

# Score windows in blocks small enough to fit in the CPU cache.
_POSITIONS_PER_BLOCK = 2**12


@dataclass(frozen=True)
class ByteCnn:
    """Byte-level CNN weights. Narrower filters are zero-padded at the end to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        block_size = max(1, _POSITIONS_PER_BLOCK // windows.shape[1])
        for start in range(0, len(windows), block_size):
            _, activations = self._convolve(windows[start : start + block_size])
            activations.max(axis=0, out=pooled[start : start + block_size])
        return softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable arrays, which the optimizer updates in place."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, in `parameters` order."""
        patches, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)
        row_indices = np.arange(len(windows))
        features = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        grad_logits = softmax(features @ self.output + self.output_bias)
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (features > 0)
        # Max pooling backpropagates only to the patch with each filter's highest activation.
        max_patches = patches[max_positions, row_indices[:, None]]
        inputs = self.embedding[max_patches].reshape(*max_positions.shape, -1)
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, self.embedding.shape[1]
        )
        grad_embedding = [
            np.bincount(max_patches.ravel(), column, 256) for column in grad_inputs.T
        ]
        grad_filters = np.einsum("wf,wfi->if", grad_pooled, inputs)
        grad_head = [
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]
        return [np.column_stack(grad_embedding), grad_filters, *grad_head]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte patches and filter activations, indexed by position and window."""
        width = len(self.filters) // self.embedding.shape[1]
        padded = np.zeros((windows.shape[1] + width - 1, len(windows)), np.intp)
        padded[: windows.shape[1]] = windows.T
        patches = np.stack(
            [padded[shift : shift + windows.shape[1]] for shift in range(width)], 2
        )
        inputs = self.embedding.take(patches, axis=0, mode="clip").reshape(
            -1, len(self.filters)
        )
        return patches, (inputs @ self.filters).reshape(*patches.shape[:2], -1)


def train_byte_cnn(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    embedding_size: int = 8,
    steps: int = 600,
    batch_size: int = 64,
    seed: int = 42,
) -> ByteCnn:
    """Train with Adam and class-balanced sampling on zero-padded windows and zero-based labels.

    About half of the sampled windows are randomly truncated so the model also learns short texts.
    """
    rng = np.random.default_rng(seed)
    filter_widths = np.repeat(widths, filters_per_width)
    filter_mask = (
        np.arange(max(widths) * embedding_size)[:, None] // embedding_size
        < filter_widths
    )
    class_sizes = np.bincount(labels)
    initial_weights = (
        rng.normal(0, 1, (256, embedding_size)),
        rng.normal(0, 1, filter_mask.shape)
        * filter_mask
        / np.sqrt(filter_widths * embedding_size),
        np.zeros(len(filter_widths)),
        rng.normal(0, 0.1, (len(filter_widths), len(class_sizes))),
        np.zeros(len(class_sizes)),
    )
    network = ByteCnn(*(weights.astype(np.float32) for weights in initial_weights))
    # Zero the embeddings of bytes unseen in training so they cannot cause random activations.
    network.embedding[np.bincount(windows.ravel(), minlength=256) == 0] = 0
    optimizer = Adam(network.parameters())
    window_size = windows.shape[1]
    sample_weights = 1 / class_sizes[labels]
    batches = rng.choice(
        len(labels), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    for step, indices in enumerate(batches):
        cutoffs = rng.integers(max(widths), 2 * window_size, (batch_size, 1))
        gradients = network.gradients(
            windows[indices] * (np.arange(window_size) < cutoffs), labels[indices]
        )
        gradients[1] *= filter_mask
        optimizer.update(gradients, rate=0.02 * (1 - step / steps))
    return network
