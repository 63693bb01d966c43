"""hitroll: sequence-hit analytics on Spark.

Turns DNA similarity-search output (or the sequences themselves) into per-gene hit
counts, annotation-enriched gene and KEGG Orthology (KO) tables, pathway reports,
audits and streaming refreshes, all as DataFrame jobs that Catalyst can plan.
"""

__version__ = "0.1.0"
