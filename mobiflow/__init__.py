"""mobiflow: origin-destination mobility networks from device location pings, on Spark.

Every job is a composition of DataFrame functions, so a whole date range and all
time bands run as one distributed plan. The layers are:

* ``mobiflow.sources``   - reading the ping feed and the parameter tables, CSV sinks, stores
* ``mobiflow.functions`` - column expressions: zone keys, wall-clock time, bands, file names
* ``mobiflow.operators`` - DataFrame-to-DataFrame steps: filters, sequencing, counts, graphs
* ``mobiflow.plans``     - the user-facing jobs built from those steps
* ``mobiflow.streaming`` - the same jobs kept current over an arriving feed
"""

__version__ = "0.1.0"
