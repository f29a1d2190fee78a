"""panelforge: Spark operators for stores of named, dated macro-financial series.

Series are keyed by expressions of the form ``DB(<group>,<ticker>,<metric>)``, where a
ticker is ``<cid>_<xcat>``. The package reads landed JSON response pages, wide CSV
exchange files and a long Parquet store, and offers DataFrame operators to select,
align, reshape, merge and audit those series. Every operator is a lazy Spark plan.
"""

__version__ = "0.1.0"
