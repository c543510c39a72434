"""Schedulable jobs: full builds, incremental refreshes, samples and the daily pipeline."""
