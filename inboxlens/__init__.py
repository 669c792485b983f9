"""inboxlens: email-engagement and customer-value analytics on Spark DataFrames.

Every operator takes DataFrames and plain arguments (as-of date, thresholds,
look-back windows) and returns a DataFrame; nothing is collected on the Spark
driver except bounded metadata (a handful of bucket edges or partition counts).
"""

from inboxlens.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
