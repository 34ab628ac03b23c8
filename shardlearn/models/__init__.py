"""Per-batch model computations that run inside a task: layers, losses and optimizers."""
