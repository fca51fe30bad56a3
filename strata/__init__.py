"""strata: a contract-driven medallion pipeline on Spark.

Raw extracts land in bronze with lineage (overwrite or keyed upsert), are
normalised and validated into silver with a quarantine of failing rows, and
are modelled into a gold star schema with reports on top.  Every operator is a
lazy DataFrame transformation; only the stage jobs in ``strata.plans`` write.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
