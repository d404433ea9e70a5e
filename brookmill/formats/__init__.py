"""Conversion between typed columns and Avro or Protobuf message payloads."""

import sys

from pyspark import cloudpickle

# Pickle the codecs by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
