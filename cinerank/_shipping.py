"""Shipping of worker-side code.

Functions that run inside Python workers (`applyInPandas`, `mapInPandas`)
are normally pickled as references to their module, which every executor
must then be able to import.  Modules holding such functions register here
to be pickled by value instead, so the jobs also run where the package is
only importable on the driver (notebooks, `spark-submit` of a checkout).
Installing the package on executors, or passing it with `--py-files`, works
as well.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
