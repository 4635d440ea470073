"""Jobs that prepare text for language-model training: scoring, filtering, de-duplication and packing.

Every job takes a ``documents`` DataFrame (``doc_id``, ``text`` and any other columns) and is a
Spark plan whose Python parts run per Arrow batch or per bounded group inside the executors.
"""
