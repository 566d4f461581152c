"""rivulet: composable PySpark operators and jobs for message topics, CSV/text files and keyed stores.

Every operator is a plain function over DataFrames or columns, so one transform serves a table,
a file stream and a topic. Jobs in :mod:`rivulet.plans` wire sources, operators and sinks together.
"""

__version__ = "0.1.0"
