"""Structured Streaming jobs that incrementally maintain a stored result.

Each job is a class bound to one output directory: ``start(stream)`` runs it and ``result()`` reads
its output. Rows may arrive out of order and arbitrarily late, so no job uses a watermark to drop
them. A job restarted on the same directory resumes from its checkpoint.
"""
