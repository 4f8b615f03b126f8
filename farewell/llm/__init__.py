"""Preparation of training text at corpus scale: filtering, deduplication,
decontamination, sanitising, scoring, chat formatting and packing.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (conversations:
``conv_id``, ``turn``, ``role``, ``text``) and ignores other columns unless its
docstring says that it keeps them. A null text counts as an empty one.
"""
