"""A tokenizer file as executors use it: by name on their own disk, or by content shipped with the job."""

from __future__ import annotations

import json
from functools import lru_cache

from tokenizers import Tokenizer

DROPPED_SPACE = "the tokenizer must drop white space, so that words are tokenized alike wherever they stand"


def tokenizer_json(path: str) -> str:
    """Content of a tokenizer file whose tokens never cross white space.

    The file is a fixed vocabulary of a few megabytes. Reading it where the
    job starts spares executors a path of their own.
    """
    with open(path, encoding="utf-8") as file:
        content = file.read()
    config = json.loads(content)
    splits = [s for s in (config.get("pre_tokenizer") or {}).get("pretokenizers", []) if s["type"] == "Split"]
    dropped = any(s["behavior"] == "Removed" and s["invert"] and " ?" not in s["pattern"].get("Regex", " ?") for s in splits)
    if config["model"]["type"] != "BPE" or not dropped or any(t["lstrip"] or t["rstrip"] for t in config["added_tokens"]):
        raise ValueError(f"{path}: {DROPPED_SPACE}")
    return content


@lru_cache(maxsize=2)
def load_tokenizer(content: str) -> Tokenizer:
    return Tokenizer.from_str(content)
