"""Column expressions: seeded hashes, store paths, tensors and images."""
