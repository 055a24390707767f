"""Operators that turn web pages and raw documents into a training corpus.

Nothing else in the library depends on this package. All operators share these conventions:

- Documents have an integer `doc_id` and a `text`; pages have a `page_id`, `url` and `html`.
- When input columns are passed through, output columns overwrite those with the same name.
- Every input row gets a result, including duplicates and rows with a null id. Null ids sort last.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
