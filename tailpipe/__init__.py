"""tailpipe: trip-emission analytics on Spark.

Loads monthly taxi trip files of several fleets, removes repeated and
implausible trips, attaches per-trip CO2 from an emission-factor lookup, and
reports when and where emissions are heaviest.  Every step is a DataFrame to
DataFrame function, so stages chain with ``DataFrame.transform`` and Catalyst
plans the whole chain at once.
"""

__version__ = "0.1.0"
