"""Statistical models of attrition and pay.

All models are fitted without sampling, using Spark ML or Spark aggregations. NumPy is only used to
solve the resulting small linear systems.
"""
