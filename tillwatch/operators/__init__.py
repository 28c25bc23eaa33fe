"""Skew-resistant operators that keep partitions balanced when a hot key holds much of the data."""
