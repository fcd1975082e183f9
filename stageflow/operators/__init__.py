"""DataFrame -> DataFrame operators: current records, cleaning, requests, rules, numbering,
sequences, checked joins, distributions and MLlib models."""
