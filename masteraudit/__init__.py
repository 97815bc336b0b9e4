"""Customer master-data audit on Spark.

Reads decoded ERP exports (customer masters, partner links, approved
exceptions) of many sales organisations, repairs identifiers and layouts,
reduces duplicate master rows, checks that each customer's bill-to, payer and
ZY partners agree, and suggests bill-to accounts by tax ID.  Every stage is a
function from DataFrames to DataFrames; ``masteraudit.plans.audit.Audit``
wires them into one lazy plan and ``masteraudit.jobs`` exposes runnable jobs.
"""

import sys

from pyspark import cloudpickle

# Ship this package's Python functions (the few pandas UDFs) to executors by
# value, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
