"""Near-duplicate detection with MinHash: LSH banding, verification, and connected components."""

from reelmill.llm.near_dedup.groups import drop_near_copies, mark_near_copies
from reelmill.llm.near_dedup.minhash import Similarity

__all__ = ["Similarity", "drop_near_copies", "mark_near_copies"]
