"""trilha: a Spark-native pipeline for literacy indicators tracked against yearly targets.

Raw result and target tables land as audited text (bronze), are typed and joined
(silver), pass data-quality checks that gate publication, and feed analytical
datasets (gold). A Structured Streaming consumer validates JSON event lines and
routes them to a bronze table or to a quarantine.

Every operator is a function over Spark DataFrames built from native column
expressions, so Catalyst can prune, push down and code-generate the whole plan.
"""

__version__ = "0.3.0"
