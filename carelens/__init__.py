"""carelens: longitudinal patient-record analytics on Spark.

Cohort statistics, time-windowed features, rule-based phenotypes, patient
clustering, similarity graphs, visit sequences and evaluated risk models,
expressed as DataFrame jobs that Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
