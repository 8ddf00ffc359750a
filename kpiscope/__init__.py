"""Portfolio KPI and failure-risk analytics on Apache Spark.

The package turns a company register, monthly KPI submissions and known
outcomes into a current warehouse panel, portfolio dashboards, risk scores,
model evaluations, survival curves and intervention economics.  Every
operator is a DataFrame -> DataFrame function (or a Column helper) so that
Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
