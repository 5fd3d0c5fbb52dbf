"""Python code that runs inside Spark tasks.

Functions handed to ``mapInPandas``, ``applyInPandas`` or ``foreachPartition``
are pickled with the task. Modules holding them are registered to be pickled
by value, so executors run them without the package being installed there.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when tasks are sent."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
