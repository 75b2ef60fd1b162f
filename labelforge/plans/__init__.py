"""Composite jobs: dataset builds, daily exports, training and scoring."""
