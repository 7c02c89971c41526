"""Preparation of training text: counts, fingerprints, filters and models over document tables."""
