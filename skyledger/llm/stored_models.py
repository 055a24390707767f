"""Model persistence, so that a model can be trained once and applied to many batches.

Models are stored as NumPy archives of plain arrays. Loading never executes code from the file.
"""

import io

import numpy as np
from pyspark.sql import SparkSession

from skyledger.errors import InvalidInputError
from skyledger.files import FileSystem
from skyledger.llm.crf import ChainModel
from skyledger.llm.language import LanguageModel
from skyledger.llm.nbsvm import NbSvm

Model = ChainModel | LanguageModel | NbSvm

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (ChainModel, LanguageModel, NbSvm)
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Atomically write a model to a new file."""
    archive = io.BytesIO()
    np.savez_compressed(archive, kind=type(model).__name__, **model.to_arrays())
    FileSystem(spark, str(path)).write_bytes(str(path), archive.getvalue())


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`."""
    arrays = dict(
        np.load(io.BytesIO(FileSystem(spark, str(path)).read_bytes(str(path))))
    )
    model_class = _MODEL_CLASSES.get(str(arrays.pop("kind", None)))
    if model_class is None:
        raise InvalidInputError(f"{path} holds no model")
    return model_class.from_arrays(arrays)
