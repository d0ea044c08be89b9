"""rxreach: prescriber scoring, segmentation and targeting on Apache Spark."""

__version__ = "0.1.0"
