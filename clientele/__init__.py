"""clientele: customer-marketing analytics on Spark.

Cleans and versions landed customer records, reports on enrollment,
income, channels, products and campaigns, compares segments with
distribution summaries and statistical tests, and ranks what drives
in-store purchases.  Every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
