"""cardledger: card authorization and ledger analytics on Spark DataFrames.

The package issues cards in bulk, ingests and authorizes purchases against
each card's balance and credit limit, posts adjustments to running balances,
replays keyed event logs to rebuild account state and answers card and
purchase-history reads.  Every job is a plain DataFrame transformation, so the
same functions serve batch runs and Structured Streaming.

Layout:

* ``schemas``    declared schemas, the money type, reason and status names
* ``session``    session defaults and the shared scratch folder
* ``sources``    readers for the ledger tables, raw topic decoders, sinks
* ``functions``  column expressions: decimal text parsing, derived ids
* ``operators``  reusable DataFrame operators (changelogs, the ordered fold,
                 skew-safe prefix scans, authorization rules, reads, reports)
* ``plans``      one function per job or report, taking a folder of tables
* ``streaming``  continuous forms of the jobs
"""

__all__ = ["schemas"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (the ordered fold, stateful stream
# processors) is shipped with the task by value, so executors need no
# separate installation of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
