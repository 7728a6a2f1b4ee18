"""PySpark analytics for movie ratings and labelled hotel reviews."""

__version__ = "0.1.0"
