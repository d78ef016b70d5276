"""Lake reports covering the ingress backlog, delivered data and run outcomes.

Most are available both as a DataFrame transformation and as a table query that applies it to a table directory.
"""
