"""DataFrame-to-DataFrame building blocks shared by the jobs."""

from farewell.operators.joins import enrich, has_match
from farewell.operators.latest import latest_per_key
from farewell.operators.sequence import distinct_first, sequence_within

__all__ = ["enrich", "has_match", "latest_per_key", "distinct_first", "sequence_within"]
