"""Read byte-level tokenizer vocabulary files, where each line holds a Base64-encoded token and its rank."""

import os
from base64 import b64decode
from pathlib import Path

MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(
    filename: str = MULTILINGUAL_VOCAB_FILE, folder: str | None = None
) -> dict[bytes, int]:
    """Read token ranks from a file in `folder` (default: `$TOKENIZER_DIR`). Only the driver needs the file."""
    lines = (
        Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    )
    return {
        b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }
