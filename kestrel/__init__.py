"""kestrel: shop, jobs and model data work on Spark DataFrames.

Sub-packages: ``sources`` (readers and writers), ``functions`` (column expressions),
``operators`` (generic DataFrame operators), ``plans`` (jobs over the shop, jobs,
accounts, ratings and posts tables) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
