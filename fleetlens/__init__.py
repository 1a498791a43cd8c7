"""Fleet telemetry analytics on Spark.

Vehicles report GPS pings through two feeds: "Alpha" writes headerless CSV
lines, one file per vehicle, and "Beta" is polled for JSON pages.  This package
turns both feeds into one typed ping log and runs the fleet's monitors over it:
crash dispatch to the nearest city, windowed speed and speeding status,
geofence entries and exits, daily mileage limits, maintenance notices matched
to registered vehicles, and an operator console of ad-hoc predicates.

Every operator is a function from DataFrames to a DataFrame, expressed with
built-in Spark SQL expressions so that Catalyst can push filters into the
scans, prune columns and pick join strategies.  Stateless operators serve batch
and streaming input alike; stateful ones have a batch form written with window
functions and aggregates, and a Structured Streaming form in
``fleetlens.streaming``.

Subpackages:

* ``functions``  - Column expressions (distance, parsing, event time, ordering).
* ``sources``    - readers and parsers for the raw inputs and dimensions.
* ``operators``  - DataFrame to DataFrame operators of the monitors.
* ``plans``      - whole jobs: read tables, run operators, write results.
* ``streaming``  - Structured Streaming forms of ingest and the monitors.
"""

import sys

from pyspark import cloudpickle

# Functions that Spark sends to its Python workers carry their code along, so the
# workers need not have this package installed, wherever the job is started from.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
