"""geopulse: Spark-native marts for a geotagged social event log.

The library turns a nested, dirty event log and a small city list into
analytical tables: messages placed in their nearest city and time zone,
per-user trajectories and home cities, weekly and monthly zone activity, and
friend recommendations for nearby users who share a channel.

Layout:

- ``geopulse.functions``: column expressions (time parsing, great-circle
  distance, time zones, id normalisation).
- ``geopulse.sources``: declared schemas, readers, sinks and the shared
  working folder.
- ``geopulse.operators``: ``DataFrame -> DataFrame`` building blocks.
- ``geopulse.plans``: jobs over a folder of input tables, and the mart
  writers that publish tables.
- ``geopulse.streaming``: the incremental (Structured Streaming) forms.
"""

__version__ = "0.1.0"
