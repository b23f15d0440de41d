"""Top-k similarity search for each query vector, by dot product or cosine similarity.

Only top-scoring query-candidate pairs are materialized as rows. The row counts of the two sides
determine which of three plans runs:

* few candidates (a catalog): broadcast them, and compute each query's top-k within its partition;
* few queries: broadcast them, and merge the top-k from each candidate partition;
* both sides large: partition candidates into cells, and prune cells that cannot hold a top match.
"""

from reelmill.operators.matching.search import (
    top_match_lists,
    top_matches,
    unpack_matches,
)

__all__ = ["top_match_lists", "top_matches", "unpack_matches"]
