"""hirescope: job-posting hiring signals on Spark.

Landed search pages become a deduplicated raw table (Bronze), Bronze rows are
cleaned and labelled by seniority, remote status and capability domain (Silver),
and every employer's monthly mix of technical hiring is published with shares
and ranks (Gold). Each step is a DataFrame transformation; jobs compose them
from scan to write.
"""

__version__ = "0.1.0"
