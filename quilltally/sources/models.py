"""Versioned storage for trained models. Earlier versions are never overwritten."""

from pyspark.ml import PipelineModel

from quilltally.sources.store import ParquetStore


def save_model(store: ParquetStore, name: str, model: PipelineModel) -> None:
    """Publish ``model`` as a new version. The previous one stays current until the save completes."""
    folder = store.path(f"models/{name}")
    version = store.files.new_name()
    model.save(f"{folder}/{version}")
    store.files.publish_version(folder, version)


def load_model(store: ParquetStore, name: str) -> PipelineModel:
    """Load the current version of a model."""
    folder = store.files.published_version(store.path(f"models/{name}"))
    if folder is None:
        raise FileNotFoundError(f"no model {name} has been saved in {store.folder}")
    return PipelineModel.load(folder)
