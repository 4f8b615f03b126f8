"""The named jobs. Each is a function of ``(spark, base_dir)`` returning a
DataFrame over the input tables under ``base_dir``.

- ``lookup``: numbered eliminations and the lookup.
- ``reactions``: scored reactions, flag decoding, the quote cleaner.
- ``summary``: season means against the series baseline.
- ``scores``: reports over the scored reactions.
- ``quotes``: reports over the cleaned quotes, sketches, near duplicates.
- ``coverage``: gaps between the vote log, biographies and the sheet.
- ``councils``: reports over the raw vote log.
- ``sheet``: the sheet as a corrected log (history, as-of, upsert).
- ``validation``: input checks with clean and quarantined outputs.
- ``repair``: wrong or outdated sheet keys, people with several biographies.
- ``alliances``: votes by former allies when a person leaves.
- ``leniency``: season scores without the coders' leniency.
- ``graphs``: components of people linked by councils, voting blocs.
- ``models``: score regression and acknowledgment classifier.
- ``outputs``: publishing, the weekly rebuild, inputs delivered as CSV.
"""
