"""Operators that prepare a text corpus for training language models.

A document is a row with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

* null text is treated as an empty string, and text is never truncated;
* other columns pass through, unless overwritten by an output column of the same name;
* empty input produces an empty result with the usual schema.

``queries`` applies each operator to the corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
