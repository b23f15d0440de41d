"""Pack tokenized documents into training sequences using sum-of-squares bin packing."""

from reelmill.llm.packing.sequences import assemble, pack

__all__ = ["assemble", "pack"]
