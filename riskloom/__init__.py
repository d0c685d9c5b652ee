"""riskloom: loan-level credit-risk analytics on Spark.

Labels, out-of-time splits, cleaning, encoding, feature selection, scaling,
boosted-tree training, evaluation and table profiling for single-family
mortgage data, expressed as DataFrame transformations and Spark ML stages.

Subpackages:
    sources    reading tables and delivered text lines, Parquet conversion, summaries
    functions  column expressions shared by the operators
    operators  DataFrame -> DataFrame building blocks (labels, splits, encoders, ...)
    plans      end-to-end jobs composed from operators (data set, reports, models)
    streaming  Structured Streaming versions of the label and delivery jobs
"""

__version__ = "0.1.0"
