"""Column expressions shared by the operators."""

from tickvault.functions import metrics, timefn

__all__ = ["metrics", "timefn"]
