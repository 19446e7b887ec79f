"""feedlens: search, counting and monitoring jobs for a short-post feed on Spark.

Layout:

- :mod:`feedlens.schemas`: fixed schemas of the feed, post, notice, language
  and watch-term tables.
- :mod:`feedlens.functions`: column expressions (matching, key times, defaults,
  report lines).
- :mod:`feedlens.sources`: table readers, the catalog, the keyed post store.
- :mod:`feedlens.operators`: DataFrame-to-DataFrame building blocks.
- :mod:`feedlens.plans`: batch jobs over a folder of tables.
- :mod:`feedlens.streaming`: the same work over landed files as streams.
"""

__version__ = "0.1.0"
