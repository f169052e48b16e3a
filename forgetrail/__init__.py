"""forgetrail: Spark jobs over code-hosting activity archives.

Reconciles archived events of every schema generation into one table and
derives issue lifecycles and survival curves, contributor growth, follow and
contribution graphs, star histories, language and code-quality tables, and a
per-developer attribute table.
"""
