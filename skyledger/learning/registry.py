"""Model registry for candidate and champion models."""

from dataclasses import asdict
from datetime import datetime
from skyledger.sources.documents import Document
from skyledger.sources.store import Store, format_run_label
