"""Parameterised Spark SQL jobs: placeholder expansion, window defaults and script execution."""

__all__ = [
]
