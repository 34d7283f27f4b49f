"""Text statistics, link analysis and ranked search over wiki-style corpora on Spark.

The package is a library of DataFrame-to-DataFrame operators
(``lexigraph.operators``), readers and writers for the line formats it uses
(``lexigraph.sources``), table-backed jobs that chain them
(``lexigraph.plans``) and Structured Streaming variants
(``lexigraph.streaming``).  All work is expressed with Spark's built-in
functions so Catalyst can prune, push down and generate code for it.
"""

__version__ = "0.1.0"
