"""riskloom: Spark-native building blocks for company default-risk scoring.

The library turns delivered company records into model inputs, groups
duplicate profiles, assigns leakage-safe folds, fits and applies
preprocessing statistics, trains and scores tree ensembles with Spark MLlib,
and computes exact metrics and per-feature attributions.  Every operator is a
DataFrame-to-DataFrame function, so Catalyst plans, prunes and distributes the
work; only small statistics ever reach the Spark driver.
"""

__all__ = ["schema", "session"]
