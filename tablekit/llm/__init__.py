"""Operators that prepare text corpora for model training.

Each module holds one operator: de-duplication (shared passages, near-equal
documents, near-equal vectors), language identification, sequence packing,
personal-data spans, toxicity scores, benchmark decontamination, preference
formatting and licence detection. ``jobs`` applies them to a folder of tables.
"""
