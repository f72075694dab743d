"""padron: turn mismatched venue registries into clean, checked tables with Spark.

Three public registries of cultural venues (museums, cinemas, libraries) arrive as
daily snapshots of text lines.  The package keeps dated snapshots, conforms their
headers and columns to one schema, cleans contact fields with native column
expressions, summarises the venues by category, provider and province, and
publishes constraint-checked tables and views.

Subpackages:

* ``functions`` -- ``Column -> Column`` rules (missing tokens, integer text,
  telephones, e-mail, postal codes, slugs, archive labels).
* ``sources`` -- reading the line tables and CSV files, choosing snapshots,
  landing them, catalog tables with safe refresh, JDBC refresh.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (conforming,
  cleaning, counts, table contracts, surrogate ids, components, sketches).
* ``plans`` -- the tables and reports built from the registries.
* ``streaming`` -- Structured Streaming versions of ingestion and capacity.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
