"""Kernels that process one bounded Arrow batch. Spark handles partitioning and shuffling."""
