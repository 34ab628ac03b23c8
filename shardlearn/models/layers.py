"""Layers for a convolutional classifier. Images use NHWC layout: (batch, height, width, channels)."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Tensors = list[np.ndarray]

_CHUNK_PIXELS = 768


class Layer(ABC):
    """Base class for layers. ``grad_output`` is the gradient of the loss with respect to the layer's output."""

    @property
    def tensor_shapes(self) -> dict[str, tuple[int, ...]]:
        """The names and shapes of the layer's weights."""
        return {}

    @property
    def learns(self) -> bool:
        """Whether the layer is trainable."""
        return False

    @abstractmethod
    def forward(self, tensors: Tensors, inputs: np.ndarray) -> np.ndarray:
        """Compute the layer's output."""

    @abstractmethod
    def backward(
        self, tensors: Tensors, inputs: np.ndarray, grad_output: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the loss with respect to the layer's input."""


@dataclass(frozen=True)
class WeightedLayer(Layer):
    """A layer with a kernel and an optional bias per output."""

    name: str
    kernel_shape: tuple[int, ...]
    trainable: bool = True
    use_bias: bool = True

    @property
    def tensor_shapes(self) -> dict[str, tuple[int, ...]]:
        bias = {f"{self.name}/bias": self.kernel_shape[-1:]} if self.use_bias else {}
        return {f"{self.name}/kernel": self.kernel_shape} | bias

    @property
    def learns(self) -> bool:
        return self.trainable

    @abstractmethod
    def write_gradients(
        self, gradients: Tensors, inputs: np.ndarray, grad_output: np.ndarray
    ) -> None:
        """Write the layer's weight gradients into ``gradients`` in place."""


class Dense(WeightedLayer):
    """A fully connected layer with a kernel of shape (inputs, outputs)."""

    def forward(self, tensors: Tensors, inputs: np.ndarray) -> np.ndarray:
        outputs = inputs @ tensors[0]
        if self.use_bias:
            outputs += tensors[1]
        return outputs

    def backward(
        self, tensors: Tensors, inputs: np.ndarray, grad_output: np.ndarray
    ) -> np.ndarray:
        return grad_output @ tensors[0].T

    def write_gradients(
        self, gradients: Tensors, inputs: np.ndarray, grad_output: np.ndarray
    ) -> None:
        np.matmul(inputs.T, grad_output, out=gradients[0])
        if self.use_bias:
            grad_output.sum(axis=0, out=gradients[1])


class Rescale(WeightedLayer):
    """A per-feature scale and shift, with a kernel of shape (features,)."""

    def forward(self, tensors: Tensors, inputs: np.ndarray) -> np.ndarray:
        return inputs * tensors[0] + (tensors[1] if self.use_bias else 0)

    def backward(
        self, tensors: Tensors, inputs: np.ndarray, grad_output: np.ndarray
    ) -> np.ndarray:
        return grad_output * tensors[0]

    def write_gradients(
        self, gradients: Tensors, inputs: np.ndarray, grad_output: np.ndarray
    ) -> None:
        for gradient, per_example in zip(
            gradients, (inputs * grad_output, grad_output)
        ):
            per_example.sum(axis=0, out=gradient)


class Conv(WeightedLayer):
    """A 2D convolution with stride 1 and "same" zero padding.

    The kernel has shape (height, width, inputs, outputs), with odd height and width. Computation uses a
    channels-first, batch-last layout so that NumPy copies contiguous blocks instead of single pixels.
    """

    def forward(self, tensors: Tensors, inputs: np.ndarray) -> np.ndarray:
        outputs = self._convolve(tensors[0], inputs)
        if self.use_bias:
            outputs += tensors[1]
        return outputs

    def backward(
        self, tensors: Tensors, inputs: np.ndarray, grad_output: np.ndarray
    ) -> np.ndarray:
        return self._convolve(tensors[0][::-1, ::-1].swapaxes(2, 3), grad_output)

    def write_gradients(
        self, gradients: Tensors, inputs: np.ndarray, grad_output: np.ndarray
    ) -> None:
        channel_grads = grad_output.swapaxes(0, 3).reshape(grad_output.shape[3], -1)
        grad_kernel = sum(
            patches @ channel_grads[:, pixels].T
            for pixels, patches in self._patches(inputs)
        )
        gradients[0][:] = grad_kernel.reshape(self.kernel_shape)
        if self.use_bias:
            channel_grads.sum(axis=1, out=gradients[1])

    def _convolve(self, kernel: np.ndarray, images: np.ndarray) -> np.ndarray:
        batch_size, height, width, _ = images.shape
        filters = kernel.reshape(-1, kernel.shape[3]).T.copy()
        feature_maps = np.empty(
            (len(filters), height * width * batch_size), np.result_type(kernel, images)
        )
        for pixels, patches in self._patches(images):
            np.matmul(filters, patches, out=feature_maps[:, pixels])
        return feature_maps.reshape(-1, height, width, batch_size).swapaxes(0, 3)

    def _patches(self, images: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (pixel slice, im2col matrix) chunks that fit the CPU cache, with one column per patch."""
        batch_size, height, width, channels = images.shape
        rows, columns = self.kernel_shape[:2]
        padded = np.zeros(
            (channels, height + rows - 1, width + columns - 1, batch_size), images.dtype
        )
        padded[
            :, rows // 2 : rows // 2 + height, columns // 2 : columns // 2 + width
        ] = images.swapaxes(0, 3)
        windows = sliding_window_view(padded, (rows, columns), axis=(1, 2)).transpose(
            4, 5, 0, 1, 2, 3
        )
        pixels_per_row = width * batch_size
        rows_per_chunk = max(1, _CHUNK_PIXELS // pixels_per_row)
        for top in range(0, height, rows_per_chunk):
            patches = windows[:, :, :, top : top + rows_per_chunk].reshape(
                rows * columns * channels, -1
            )
            yield slice(
                top * pixels_per_row, (top + rows_per_chunk) * pixels_per_row
            ), patches


@dataclass(frozen=True)
class Relu(Layer):
    """A ReLU activation, which clips negative values to 0."""

    def forward(self, tensors: Tensors, inputs: np.ndarray) -> np.ndarray:
        return inputs.clip(0, np.inf)

    def backward(
        self, tensors: Tensors, inputs: np.ndarray, grad_output: np.ndarray
    ) -> np.ndarray:
        return grad_output * (inputs > 0)


@dataclass(frozen=True)
class MaxPool(Layer):
    """Per-channel max pooling over non-overlapping square windows; ``size`` must divide the image height and width."""

    size: int = 2

    def forward(self, tensors: Tensors, inputs: np.ndarray) -> np.ndarray:
        return reduce(np.maximum, self._cells(self._squares(inputs))).swapaxes(0, 3)

    def backward(
        self, tensors: Tensors, inputs: np.ndarray, grad_output: np.ndarray
    ) -> np.ndarray:
        windows = self._squares(inputs)
        cells = np.stack(self._cells(windows))
        cell_grads = (cells == cells.max(axis=0)).astype(grad_output.dtype)
        cell_grads *= np.ascontiguousarray(grad_output.swapaxes(0, 3)) / cell_grads.sum(
            axis=0
        )
        grad_input = np.empty(windows.shape, grad_output.dtype)
        for cell, cell_grad in zip(self._cells(grad_input), cell_grads):
            cell[:] = cell_grad
        return grad_input.reshape(inputs.swapaxes(0, 3).shape).swapaxes(0, 3)

    def _cells(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one view per position in the pooling window, spanning all windows."""
        return [
            windows[:, :, row, :, column]
            for row in range(self.size)
            for column in range(self.size)
        ]

    def _squares(self, inputs: np.ndarray) -> np.ndarray:
        batch_size, height, width, channels = inputs.shape
        shape = (
            channels,
            height // self.size,
            self.size,
            width // self.size,
            self.size,
            batch_size,
        )
        return inputs.swapaxes(0, 3).reshape(shape)


@dataclass(frozen=True)
class Flatten(Layer):
    """Flattens each example into a vector in (row, column, channel) order."""

    def forward(self, tensors: Tensors, inputs: np.ndarray) -> np.ndarray:
        return inputs.reshape(len(inputs), -1)

    def backward(
        self, tensors: Tensors, inputs: np.ndarray, grad_output: np.ndarray
    ) -> np.ndarray:
        return grad_output.reshape(inputs.shape)
