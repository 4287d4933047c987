"""Test helpers: row builders, comparison utilities and single-machine reference implementations of the jobs."""
