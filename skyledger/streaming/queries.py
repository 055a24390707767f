"""Query wrappers that backfill each streaming job from a directory and return its output table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.context.boundaries import build_outline_index
from skyledger.oblasts.dictionary import OblastDictionary
from skyledger.scratch import new_scratch_path
from skyledger.sources.inputs import open_tables
from skyledger.sources.store import Store, create_scratch_store
from skyledger.sources.tables import Tables
from skyledger.streaming import context, register
