"""refinery: bronze / silver / gold retail ETL on Spark DataFrames.

Raw order and customer extracts are loaded as text (bronze), cleaned,
validated and deduplicated (silver), and modelled into a customer dimension,
a star schema and revenue aggregates (gold).  Every operator is a lazy
``DataFrame -> DataFrame`` transform built from native Spark expressions, so
Catalyst plans and codegen cover the whole pipeline.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
