"""cardwatch: card-payment fraud analytics on Apache Spark.

Point-in-time velocity and device-risk features, a two-tier fraud-scoring
cascade (model-free scorecard or trained tree models), evaluation against
labels, Population Stability Index drift monitoring and canary-release
analysis, all expressed as DataFrame jobs that Catalyst plans and
Structured Streaming runs continuously.
"""

__version__ = "0.1.0"
