"""quillstat: applied-statistics operators on Spark DataFrames.

Loading and cleaning, descriptive statistics, hypothesis tests, linear models
with inference and diagnostics, model selection, resampling, classification,
clustering, ordered aggregations and point-cloud downsampling. Work that grows
with the data runs as Spark jobs; only bounded summaries (p x p moment
matrices, level lists, cluster centres) reach the Spark driver.
"""

__version__ = "0.1.0"
