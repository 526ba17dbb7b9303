"""Keyed building blocks composed by the jobs in ``keyfold.plans``."""
