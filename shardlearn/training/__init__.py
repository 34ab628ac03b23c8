"""Distributed training: shard assignment, local training steps, update merging and learning curves."""
