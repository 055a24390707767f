"""Batch jobs. Each reads named tables and publishes all its outputs as one release."""
