"""Data splitting, training, tuning and evaluation for regression models."""
