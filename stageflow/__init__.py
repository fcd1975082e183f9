"""stageflow: Spark jobs that clean clinical visit exports, train and apply stage models, and
explain staging decisions, over tables of any size.

Subpackages: `functions` (column expressions), `operators` (DataFrame operators),
`sources` (readers, model store), `plans` (the jobs) and `streaming` (streaming jobs).
"""

__version__ = "0.1.0"
