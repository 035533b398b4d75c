"""skuforge: turn flat, messy product-catalogue exports into a normalised relational model on Spark.

The library is a set of DataFrame operators (``skuforge.operators``), column functions
(``skuforge.functions``), sources and sinks (``skuforge.sources``), composed loads
(``skuforge.plans``) and streaming jobs (``skuforge.streaming``).
"""

from skuforge.config import CatalogueConfig, DEFAULT_CONFIG

__all__ = ["CatalogueConfig", "DEFAULT_CONFIG"]
