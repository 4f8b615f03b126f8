"""Spark jobs that turn a game show's vote log and a hand-coded reaction sheet
into numbered eliminations, scored reactions, tidy parting quotes and season
summaries, plus the checks, reports and streams built around them.

Subpackages:

- ``sources``: readers and writers (CSV, JSON records, sheet exports, publishing).
- ``functions``: ``Column`` to ``Column`` helpers (keys, flags, text, rounding).
- ``operators``: ``DataFrame`` to ``DataFrame`` building blocks (dedup with first
  position, skew-safe sequencing, null-safe enrichment, latest-per-key, graphs,
  sketches, similarity).
- ``plans``: the named jobs, each a function of ``(spark, base_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
