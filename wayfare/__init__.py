"""wayfare: GPS trajectory analytics and transport-mode classification on Spark.

The library turns raw GPS track lines and time-interval mode labels into
per-point kinematics, labelled and unlabelled trip segments, and trains and
compares transport-mode classifiers. Every operator takes and returns Spark
DataFrames; the heavy lifting stays inside Spark SQL expressions, windows,
joins and aggregates so that jobs scale out with the cluster.
"""

__version__ = "0.1.0"
