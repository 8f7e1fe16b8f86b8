"""stressline: monthly composite economic stress indicators on Spark.

Landed statistical tables, coded extracts and daily market feeds go in; monthly indicators,
an aligned panel, standardised sub-indices, an overall index, lead-lag validation and tidy
exports come out. Every operator is a DataFrame transformation keyed by entity, so one job
serves one country or many regions at once.
"""
