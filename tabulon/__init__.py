"""tabulon: turn scattered open-data files into analysis-ready Spark tables.

The flow is discover -> fetch -> unpack -> manifest -> read -> merge.  Every
stage is a DataFrame-to-DataFrame operator: files, links, archive members,
layouts and outcomes are rows, so the work is spread over executors and the
driver only ever sees small metadata (layouts and their file lists).
"""

__version__ = "0.1.0"
