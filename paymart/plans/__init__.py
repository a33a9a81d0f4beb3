"""Composed jobs: the model chain, the daily refresh and incremental upkeep."""
