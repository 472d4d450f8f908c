"""spendplan: marketing-mix analysis and budget planning on Apache Spark.

The library turns raw campaign delivery records into per-segment channel budget
recommendations:

    raw records -> clean rows -> (segment, period, channel) cells
      -> zero-filled period x channel grid -> log1p features
      -> non-negative ridge fit per segment -> water-filling budget split
      -> marginal ROI, shares, gains and the financial summary

Every step is a DataFrame -> DataFrame function, so one Spark job fits every
segment (brand, region, ...) and allocates every budget scenario at once.
"""

import sys

from pyspark import cloudpickle

# Executors need not have this package installed: the Python steps (the
# per-segment solve, the channel-name normaliser) travel with their tasks,
# pickled by value together with the package code they call.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
