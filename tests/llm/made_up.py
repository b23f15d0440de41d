"""Synthetic test documents. All names, numbers, addresses and keys are fictitious."""

import string
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from reelmill.sources.tables import create_literal_df

_STOP_WORDS = ("the", "of", "and", "to", "in")


def words(seed, count):
    """Generate random six-letter words, with duplicates unlikely."""
    rng = Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(count)]


def prose(seed, count=80):
    """Generate prose-like text: ten-word sentences of random words mixed with stop words."""
    rng, tokens = Random(seed), words(seed, count)
    tokens[1::3] = rng.choices(_STOP_WORDS, k=len(tokens[1::3]))
    sentences = (" ".join(tokens[start : start + 10]) for start in range(0, count, 10))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "one",
    "One",
    "two words",
    "ÉTÉ Straße İ K",
    "été straße i k",
    "no break space\x1cand\x85more \x00 nul",
    "𝒜 😀 astral text 😀 𝒜",
    "a b a b a b a b c",
    "<|endoftext|> it's 12345 <|ENDOFTEXT|>",
    prose(0),
    prose(0).upper(),
    prose(0).replace("\n", " \r\n\t"),
    prose(1, 30_000),
    "x" * 20_000,
)


def make_documents_df(spark, texts):
    """Create a documents DataFrame from texts or ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return create_literal_df(spark, "doc_id bigint, text string", rows)


def write_data_folder(data_dir: Path, texts) -> str:
    """Write the texts as documents in two languages and three sources, and return the directory."""
    ids = range(len(texts))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array([("en", "de")[i % 2] for i in ids], pa.string()),
        "source": pa.array([f"src{i % 3}" for i in ids], pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    return str(data_dir)


def read_texts(data_dir):
    """Read the document texts keyed by ID, replacing nulls with empty strings."""
    rows = pq.read_table(Path(data_dir, "documents.parquet")).to_pylist()
    return {
        row["doc_id"]: row["text"] or ""
        for row in sorted(rows, key=lambda r: r["doc_id"])
    }


def ascii_lower(text):
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def ascii_words(text):
    """Split on ASCII whitespace only."""
    return [word.decode() for word in text.encode().split()]
