"""Training-data operators: fingerprints, deduplication, quality, tokens, mixing.

Each module holds one operator as DataFrame-to-DataFrame functions;
``jobs`` applies them to whole landed tables. Modules that run numpy inside
tasks need this package importable on the workers.
"""
