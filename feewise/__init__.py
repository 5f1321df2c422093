"""feewise: Spark jobs for the enrolment, fee and subscription data of training institutes.

Every operator is a plain function from DataFrames to DataFrames that processes
all institutes (tenants) of the platform in one job. ``feewise.plans.jobs`` holds
the runnable jobs that read the tables from a folder and call the operators.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so the package has to be
# importable on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
