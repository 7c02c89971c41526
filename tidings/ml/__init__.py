"""Learned text models for the alerting domain."""
