"""tierline: a layered retail data flow on Spark.

Raw JSON extractions land as envelope files; they are validated and split into
replayable bronze documents, typed and merged into silver tables, checked
against declarative quality rules with an audit log, a quarantine and a gate,
and summarised into gold sales marts.  Every step is a DataFrame operator, so
the whole flow runs as Spark jobs and scales with the cluster.
"""

__version__ = "0.1.0"
