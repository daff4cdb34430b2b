"""agrolens: a Spark-native warehouse for crop production, weather and commodity prices.

The package turns recorded fetches of three public feeds into raw tables, dimensions and
facts, publishes the dashboard views and typed lookups over them, searches a data
catalog by vector similarity and enforces request quotas over the service's request log.
All of the work runs as Spark DataFrame jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
