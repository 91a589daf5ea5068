"""Load the fixed vocabularies of public byte-level tokenizers."""

import base64
import os
from pathlib import Path

MAX_TOKENS = 2**20


def read_vocabulary(file_name: str, folder: str | None = None) -> list[bytes]:
    """Read a rank file and return its tokens in rank order. Each line holds a Base64-encoded token and its rank.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable. Executors do not need access to the file: tasks
    receive lookup tables built from the vocabulary, whose size is capped by ``MAX_TOKENS``.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
    lines = (line.split() for line in path.read_bytes().splitlines() if line)
    by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if len(by_rank) > MAX_TOKENS or by_rank.keys() != set(
        range(len(set(by_rank.values())))
    ):
        raise ValueError(
            f"{path} must rank at most {MAX_TOKENS} distinct tokens from 0 on, without gaps"
        )
    if sum(len(token) == 1 for token in by_rank.values()) != 256:
        raise ValueError(f"{path} must hold a token for every byte")
    return [by_rank[rank] for rank in range(len(by_rank))]
