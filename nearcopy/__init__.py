"""nearcopy: near-duplicate document detection as Spark DataFrame jobs.

Text lines or table rows become word shingles and min-wise hash signatures;
similar pairs are found by exact Jaccard, by an all-pairs signature estimate
and by banded locality-sensitive hashing, and the three answers are lined up
in one report. All data work runs distributed on Spark.
"""

__version__ = "0.1.0"
