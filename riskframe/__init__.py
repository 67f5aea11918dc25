"""riskframe: DataFrame jobs for preparing and evaluating tabular risk models on Spark.

Modules:

- ``sources``: declared table schemas, readers and writers.
- ``functions``: column expressions (hash uniforms, ordinal maps, text cleaning, quantiles).
- ``operators``: DataFrame-to-DataFrame building blocks (links, profiling, encoding,
  imputation, sampling, metrics, bands, manifests, models).
- ``plans``: whole jobs over named tables, each taking ``(spark, data_dir)``.
- ``streaming``: incremental versions of the link jobs on Structured Streaming.
"""

__version__ = "0.1.0"
