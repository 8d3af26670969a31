"""Build, verify and analyse the field catalog of a BI server on Spark.

A *project* contains *models*, a model lists *explores*, and an explore exposes *fields*. The server
describes each explore in one nested JSON document. This package flattens those documents into an
*inventory* with one row per project, model, explore and field, which feeds the downstream jobs.
"""

__version__ = "0.1.0"
