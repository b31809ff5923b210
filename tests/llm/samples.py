"""Synthetic texts for the corpus tests."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"

# Synthetic edge cases for word splitting and tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two   words  ",
    "a   b  c　 d \x85e\n\n\nf \n g\x1c h",
    "naïve ÉCOLE straße 東京タワー 🙂🙂 привет мир \x00 nul",
    "it's  <|endoftext|> <s> </s><unk> 'll 12345 ▁marked",
    "a" * 3000,
    "ab " * 400,
]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of random synthetic words."""
    return " ".join(
        f"w{rng.randrange(vocab_size)}" + "." * (position % 9 == 8)
        for position in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new random words."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def read_sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )
