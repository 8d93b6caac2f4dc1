"""Save and load a fitted model as a single file, so later crawls are scored by the same model.

The file is a NumPy archive containing JSON metadata and the arrays it references. Nothing is
pickled, so loading a file cannot execute code.
"""

from __future__ import annotations

import io
import json

import numpy as np
import pandas as pd
from pyarrow import fs

from tickmart.llm.domains import DomainClassifier
from tickmart.llm.language import LanguageModel
from tickmart.llm.quality import Rule, RuleEnsemble
from tickmart.llm.tables import resolve_file_system
from tickmart.llm.transcripts import TranscriptModel

Model = DomainClassifier | LanguageModel | RuleEnsemble | TranscriptModel


def save_model(model: Model, path: str) -> None:
    """Write the model to a new file, at a local path or on shared storage."""
    filesystem, file_path = resolve_file_system(path)
    if filesystem.get_file_info(file_path).type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} exists")
    fields, arrays = dict(vars(model)), {}
    if isinstance(model, RuleEnsemble):
        fields["weights"] = [
            (rule.conditions, weight) for rule, weight in model.weights.items()
        ]

    def register_array(array: np.ndarray | pd.Index) -> dict[str, str]:
        key = f"array_{len(arrays)}"
        arrays[key] = np.asarray(array)
        return {"array": key}

    metadata = json.dumps([type(model).__name__, fields], default=register_array)
    np.savez_compressed(buffer := io.BytesIO(), description=metadata, **arrays)
    with filesystem.open_output_stream(file_path, compression=None) as file:
        file.write(buffer.getbuffer())


def load_model(path: str) -> Model:
    """Load a model written by ``save_model``. Its results are identical to the original's."""
    filesystem, file_path = resolve_file_system(path)
    with filesystem.open_input_file(file_path) as file, np.load(
        io.BytesIO(file.read())
    ) as archive:
        model_type, fields = json.loads(
            archive["description"].item(),
            object_hook=lambda obj: archive[obj["array"]] if "array" in obj else obj,
        )
    builders = {
        "DomainClassifier": DomainClassifier,
        "LanguageModel": _build_language_model,
        "RuleEnsemble": _build_rule_ensemble,
        "TranscriptModel": TranscriptModel,
    }
    return builders[model_type](**fields)


def _build_language_model(
    languages: list[str],
    features: dict[str, np.ndarray],
    log_frequencies: dict[str, np.ndarray],
) -> LanguageModel:
    return LanguageModel(
        languages,
        {int(order): pd.Index(hashes) for order, hashes in features.items()},
        {int(order): table for order, table in log_frequencies.items()},
    )


def _build_rule_ensemble(intercept: float, weights: list[list]) -> RuleEnsemble:
    rules = {
        Rule(tuple(map(tuple, conditions))): weight for conditions, weight in weights
    }
    return RuleEnsemble(intercept, rules)
